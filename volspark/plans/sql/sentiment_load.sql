WITH payloads AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.data[*]') END AS records
    FROM sentiment_payloads
), records AS (
    SELECT fetched_at, payload_id, generate_subscripts(records, 1) AS place,
           unnest(records) AS record,
           unnest(records) ->> 'timestamp' AS second_text, unnest(records) ->> 'value' AS value_text
    FROM payloads
)
SELECT epoch_ms(second_text::BIGINT * 1000)::DATE AS trade_date, value_text::DOUBLE AS fg_index
FROM records
WHERE json_type(record, '$.timestamp') = 'VARCHAR' AND json_type(record, '$.value') = 'VARCHAR'
  AND regexp_full_match(second_text, '[0-9]{1,10}')
  AND regexp_full_match(value_text, '[0-9]+(\.[0-9]+)?')
QUALIFY row_number() OVER (PARTITION BY trade_date
                           ORDER BY fetched_at DESC, payload_id DESC, place) = 1
