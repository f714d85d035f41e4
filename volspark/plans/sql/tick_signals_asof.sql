-- uses: clean_ticks, trend_chunk_stitch, sentiment_load
SELECT tick_id, k.asset_id, t.trade_date AS trend_date, last_trend AS trend,
       s.trade_date AS fg_date, fg_index
FROM clean_ticks k
ASOF LEFT JOIN trend_chunk_stitch t ON t.asset_id = k.asset_id AND ts::DATE >= t.trade_date
ASOF LEFT JOIN sentiment_load s ON ts::DATE >= s.trade_date
