-- uses: training_splits
WITH grid AS (
    SELECT point::INTEGER AS point_no, low + point * ((high - low) / 199) AS grid_value
    FROM (SELECT min(volatility) AS low, max(volatility) AS high FROM training_splits),
         range(200) AS points(point)
), splits AS (
    SELECT split_name, count(*) AS n_rows, min(volatility) AS min_value,
           max(volatility) AS max_value, stddev_samp(volatility) AS std_value,
           std_value * pow(n_rows, -0.2) AS h
    FROM training_splits GROUP BY split_name HAVING min_value < max_value
), curves AS (
    SELECT split_name, point_no, grid_value,
           avg(exp(-0.5 * ((grid_value - volatility) / h) ^ 2) / h / sqrt(2 * pi())) AS density,
           n_rows, min_value, max_value, std_value
    FROM splits JOIN training_splits USING (split_name), grid GROUP BY ALL
)
SELECT * REPLACE (if(density < 1e-200, 0, density) AS density) FROM curves
