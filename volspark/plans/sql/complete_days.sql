-- uses: clean_panel, regime_assign
WITH lagged AS (
    SELECT *, lag(close_price) OVER in_time AS previous,
           CASE WHEN close_price > 0 AND previous > 0 THEN ln(close_price / previous) END
               AS log_return,
           high_price - low_price AS hl_spread,
           close_price - lag(close_price, 3) OVER in_time AS momentum_3,
           volume - lag(volume) OVER in_time AS vol_change
    FROM clean_panel WINDOW in_time AS (PARTITION BY asset_id ORDER BY trade_date)
), rolled AS (
    SELECT *, CASE WHEN count(log_return) OVER five = 5 THEN stddev_samp(log_return) OVER five END
                  AS rolling_std_5
    FROM lagged WINDOW five AS (PARTITION BY asset_id ORDER BY trade_date ROWS 4 PRECEDING)
)
SELECT asset_id, trade_date, close_price, volume, trend, fg_index, cluster, log_return, hl_spread,
       momentum_3, vol_change, rolling_std_5
FROM rolled JOIN regime_assign USING (asset_id, trade_date)
WHERE open_price + hl_spread + momentum_3 + vol_change + rolling_std_5 IS NOT NULL
