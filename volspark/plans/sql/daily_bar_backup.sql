-- uses: chart_payload_ticks
SELECT asset_id, trade_date, arg_min(price, epoch_ms) AS open_price, max(price) AS high_price,
       min(price) AS low_price, arg_max(price, epoch_ms) AS close_price,
       coalesce(sum(volume), 0) AS volume, payload_id
FROM chart_payload_ticks
JOIN (SELECT DISTINCT payload_id, fetched_at FROM chart_payloads) USING (payload_id)
GROUP BY asset_id, trade_date, payload_id, fetched_at HAVING count(price) > 0
QUALIFY row_number() OVER (PARTITION BY asset_id, trade_date
                           ORDER BY fetched_at DESC, payload_id DESC) = 1
