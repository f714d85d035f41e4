-- uses: clean_panel, tick_daily_bars, sentiment_load, trend_chunk_stitch
WITH starts AS (
    SELECT asset_id, coalesce(last_stored - 6, least(
        min(trade_date),
        greatest(max(trade_date), (SELECT max(s.trade_date) FROM sentiment_load s)) - 6
    )) AS first_day
    FROM tick_daily_bars
    LEFT JOIN (SELECT asset_id, max(trade_date) AS last_stored FROM clean_panel GROUP BY ALL)
        USING (asset_id)
    GROUP BY asset_id, last_stored HAVING max(trade_date) >= first_day
), bars AS (
    SELECT b.*, (SELECT last_trend FROM trend_chunk_stitch t
                 WHERE t.asset_id = b.asset_id AND t.trade_date BETWEEN first_day AND b.trade_date
                 ORDER BY t.trade_date DESC LIMIT 1) AS trend
    FROM tick_daily_bars b JOIN starts USING (asset_id) WHERE trade_date >= first_day
), moods AS (
    SELECT asset_id, trade_date, fg_index FROM starts JOIN sentiment_load ON trade_date >= first_day
)
SELECT asset_id, trade_date, coalesce(p.open_price, b.open_price) AS open_price,
       coalesce(p.high_price, b.high_price) AS high_price,
       coalesce(p.low_price, b.low_price) AS low_price,
       coalesce(p.close_price, b.close_price) AS close_price,
       coalesce(p.volume, b.volume) AS volume, coalesce(p.trend, b.trend) AS trend,
       coalesce(p.fg_index, m.fg_index) AS fg_index, p.asset_id IS NULL AS is_new
FROM clean_panel p
FULL JOIN bars b USING (asset_id, trade_date)
FULL JOIN moods m USING (asset_id, trade_date)
