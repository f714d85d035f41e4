-- uses: forward_target_sets
WITH targets AS (
    SELECT 'forward_' || horizon AS target_name, forward_volatility AS x FROM forward_target_sets
), grid AS (
    SELECT point::INTEGER AS point_no, low + point * ((high - low) / 199) AS grid_value
    FROM (SELECT min(x) AS low, max(x) AS high FROM targets), range(200) AS points(point)
), figures AS (
    SELECT target_name, count(*) AS n_rows, min(x) AS min_value, max(x) AS max_value,
           stddev_samp(x) AS std_value, std_value * pow(n_rows, -0.2) AS h
    FROM targets GROUP BY target_name HAVING min_value < max_value
), curves AS (
    SELECT target_name, point_no, grid_value,
           avg(exp(-0.5 * ((grid_value - x) / h) ^ 2) / h / sqrt(2 * pi())) AS density,
           n_rows, min_value, max_value, std_value
    FROM figures JOIN targets USING (target_name), grid GROUP BY ALL
)
SELECT * REPLACE (if(density < 1e-200, 0, density) AS density) FROM curves
