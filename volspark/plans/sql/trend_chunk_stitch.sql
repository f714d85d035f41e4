SELECT asset_id, trade_date, first(trend ORDER BY chunk_id) AS first_trend,
       last(trend ORDER BY chunk_id) AS last_trend, count(DISTINCT chunk_id) AS n_chunks
FROM trend_chunks GROUP BY ALL
