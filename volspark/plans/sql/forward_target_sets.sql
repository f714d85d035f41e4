-- uses: complete_days
WITH labelled AS (
    SELECT horizon, d.*, stddev_samp(log_return) OVER ahead AS forward_volatility
    FROM complete_days d, (VALUES (5), (21), (30)) AS horizons(horizon)
    WINDOW ahead AS (PARTITION BY horizon, asset_id ORDER BY trade_date
                     ROWS BETWEEN 1 FOLLOWING AND horizon FOLLOWING)
    QUALIFY count(*) OVER ahead = horizon
), named AS (
    SELECT *, dense_rank() OVER (PARTITION BY horizon ORDER BY trade_date) AS day_no,
           count(DISTINCT trade_date) OVER (PARTITION BY horizon) AS n,
           CASE WHEN day_no <= 3 * n // 5 THEN 'train'
                WHEN day_no <= 3 * n // 5 + n // 5 THEN 'validation' ELSE 'test' END AS split_name,
           CASE WHEN split_name = 'train' THEN forward_volatility END AS known
    FROM labelled
)
SELECT horizon, asset_id, trade_date, split_name,
       * EXCLUDE (horizon, asset_id, trade_date, split_name, day_no, n, known),
       (forward_volatility - avg(known) OVER own)
           / if(min(known) OVER own < max(known) OVER own, stddev_pop(known) OVER own, 1) AS target
FROM named WINDOW own AS (PARTITION BY horizon)
