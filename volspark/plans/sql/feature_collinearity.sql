-- uses: complete_days
WITH cells AS (
    SELECT asset_id, trade_date, unnest(range(14)) AS column_no,
           unnest(['open_price', 'high_price', 'low_price', 'close_price', 'volume', 'trend',
                   'fg_index', 'log_return', 'hl_spread', 'co_spread', 'momentum_3', 'vol_change',
                   'rolling_std_5', 'cluster']) AS column_name,
           unnest([open_price, high_price, low_price, d.close_price, d.volume, d.trend, d.fg_index,
                   log_return, hl_spread, d.close_price - open_price, momentum_3, vol_change,
                   rolling_std_5, cluster]) AS x
    FROM complete_days d JOIN clean_panel USING (asset_id, trade_date)
)
SELECT a.column_name AS column_a, b.column_name AS column_b, count(*) AS n_pairs,
       CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation,
       coalesce(abs(correlation) >= 0.7, false) AS is_high
FROM cells a JOIN cells b USING (asset_id, trade_date)
WHERE a.column_no < b.column_no GROUP BY column_a, column_b
