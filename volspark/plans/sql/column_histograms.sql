-- uses: panel_values
WITH ranges AS (
    SELECT asset_id, column_name, min(x) - if(min(x) = max(x), 0.5, 0) AS lo,
           max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM panel_values WHERE x IS NOT NULL GROUP BY ALL
)
SELECT asset_id, column_name, bin::INTEGER AS bin_no, lo + bin * ((hi - lo) / 30) AS bin_low,
       (hi - lo) / 30 AS bin_width,
       count(x) FILTER (least(floor(30 * (x - lo) / (hi - lo)), 29) = bin) AS n_values
FROM ranges JOIN panel_values USING (asset_id, column_name), range(30) AS bins(bin)
GROUP BY ALL
