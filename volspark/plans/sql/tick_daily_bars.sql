-- uses: clean_ticks
SELECT asset_id, ts::DATE AS trade_date,
       first(price ORDER BY ts, tick_id) FILTER (price IS NOT NULL) AS open_price,
       max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY ts, tick_id) FILTER (price IS NOT NULL) AS close_price,
       coalesce(sum(volume), 0) AS volume, count(*) AS n_ticks
FROM clean_ticks GROUP BY ALL HAVING count(price) > 0
