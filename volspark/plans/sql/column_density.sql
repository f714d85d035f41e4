-- uses: panel_values
WITH grids AS (
    SELECT asset_id, column_name, point::INTEGER AS point_no,
           min(x) + point * ((max(x) - min(x)) / 199) AS grid_value,
           stddev_samp(x) * pow(count(x), -0.2) AS bandwidth
    FROM panel_values, range(200) AS points(point)
    GROUP BY asset_id, column_name, point HAVING min(x) < max(x)
), curves AS (
    SELECT g.*,
           avg(exp(-0.5 * ((grid_value - x) / bandwidth) ^ 2) / bandwidth / sqrt(2 * pi())) AS mean
    FROM grids g JOIN panel_values USING (asset_id, column_name) GROUP BY ALL
)
SELECT * EXCLUDE (mean), if(mean < 1e-200, 0, mean) AS density FROM curves
