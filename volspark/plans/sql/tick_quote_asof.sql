-- uses: clean_ticks, chart_payload_ticks
WITH quotes AS (
    SELECT asset_id, epoch_ms AS quote_ms, epoch_ms(epoch_ms) AS quoted_at, price AS quote_price
    FROM chart_payload_ticks
    JOIN (SELECT DISTINCT payload_id, fetched_at FROM chart_payloads) USING (payload_id)
    WHERE price IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY asset_id, epoch_ms ORDER BY fetched_at DESC, payload_id DESC) = 1
)
SELECT tick_id, t.asset_id, quote_ms, quote_price,
       CASE WHEN price > 0 AND quote_price > 0 THEN price / quote_price - 1 END AS price_gap
FROM clean_ticks t ASOF LEFT JOIN quotes q ON t.asset_id = q.asset_id AND ts >= quoted_at
