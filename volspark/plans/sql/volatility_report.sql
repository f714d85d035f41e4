-- uses: request_features, published_trees
WITH walks AS (
    SELECT model_name, request_id, bar_date, head,
           [close_price, volume, trend, fg_index, cluster, log_return, hl_spread, momentum_3,
            vol_change, rolling_std_5] AS x,
           2 + (x[inputs[1]] > thresholds[1])::INTEGER AS a,
           2 * a + (x[inputs[a]] > thresholds[a])::INTEGER AS b,
           leaves[2 * b + (x[inputs[b]] > thresholds[b])::INTEGER - 7] AS leaf
    FROM request_features, published_trees WHERE outcome = 'ok'
), scores AS (
    SELECT model_name, request_id, bar_date, sum(leaf) FILTER (head = 'mu') AS mu,
           1.959963985 * exp(sum(leaf) FILTER (head = 'log_sigma')) AS half_width
    FROM walks GROUP BY ALL
)
SELECT request_id, if(p.model_name = 'forecast', 'Forecast (t+1)', 'Nowcast (t)') AS row_type,
       bar_date, round_even(p.mu, 4) AS volatility, round_even(i.mu - i.half_width, 4) AS low_95,
       round_even(i.mu + i.half_width, 4) AS high_95
FROM scores p JOIN scores i USING (request_id, bar_date)
WHERE (p.model_name, i.model_name)
    IN (('nowcast_point', 'nowcast_interval'), ('forecast', 'forecast'))
UNION ALL BY NAME
SELECT request_id, outcome AS row_type FROM request_features WHERE outcome <> 'ok'
