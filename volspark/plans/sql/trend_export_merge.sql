WITH files AS (
    SELECT *, string_split_regex(file_text, '\r?\n') AS lines FROM trend_exports
    WHERE regexp_full_match(file_name, '20(1[7-9]|2[0-5])_[12]\.csv')
), lines AS (
    SELECT asset_id, file_name, export_id, generate_subscripts(lines, 1) AS line_no,
           unnest(lines) AS line
    FROM files
)
SELECT asset_id, try_cast(split_part(line, ',', 1) AS DATE) AS trade_date,
       try_cast(split_part(line, ',', 2) AS INTEGER) AS trend, file_name
FROM lines
WHERE regexp_full_match(line, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *, *[0-9]{1,3} *')
  AND year(trade_date) > 0
QUALIFY row_number() OVER (PARTITION BY asset_id, trade_date
                           ORDER BY file_name, export_id, line_no) = 1
