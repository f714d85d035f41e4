WITH pages AS (
    SELECT *, CASE WHEN json_valid(body) THEN try_cast(body::JSON AS DOUBLE[][]) END AS candles
    FROM candle_pages
), candles AS (
    SELECT asset_id, fetched_at, page_id, unnest(candles) AS c,
           generate_subscripts(candles, 1) AS place
    FROM pages
)
SELECT asset_id, epoch_ms(c[1]::BIGINT)::DATE AS trade_date, c[2] AS open_price,
       c[3] AS high_price, c[4] AS low_price, c[5] AS close_price, c[6] AS volume
FROM candles
WHERE len(c) = 6 AND c[1] BETWEEN 0 AND 1e13 AND c[1] = floor(c[1])
QUALIFY row_number() OVER (PARTITION BY asset_id, trade_date
                           ORDER BY fetched_at DESC, page_id DESC, place DESC) = 1
