WITH payloads AS (
    SELECT DISTINCT payload_id, asset_id, CASE WHEN json_valid(body) THEN body END AS body
    FROM chart_payloads
), arrays AS (
    SELECT payload_id, asset_id, side, try_cast(json_extract(body, side) AS DOUBLE[][]) AS pairs
    FROM payloads, (VALUES ('prices'), ('total_volumes')) AS sides(side)
), pairs AS (
    SELECT payload_id, asset_id, side, unnest(pairs) AS p, generate_subscripts(pairs, 1) AS place
    FROM arrays
), latest AS (
    SELECT payload_id, asset_id, side, p[1]::BIGINT AS epoch_ms, p[2] AS x FROM pairs
    WHERE len(p) = 2 AND p[1] BETWEEN 0 AND 1e13 AND p[1] = floor(p[1])
    QUALIFY row_number() OVER (PARTITION BY payload_id, side, p[1] ORDER BY place DESC) = 1
)
SELECT payload_id, epoch_ms, asset_id, epoch_ms(epoch_ms)::DATE AS trade_date, p.x AS price,
       v.x AS volume
FROM latest p JOIN latest v USING (payload_id, asset_id, epoch_ms)
WHERE p.side = 'prices' AND v.side = 'total_volumes'
