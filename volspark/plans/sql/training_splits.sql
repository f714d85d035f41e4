-- uses: feature_table
WITH named AS (
    SELECT *, dense_rank() OVER (ORDER BY trade_date) AS day_no,
           count(DISTINCT trade_date) OVER () AS n,
           CASE WHEN day_no <= 3 * n // 5 THEN 'train'
                WHEN day_no <= 3 * n // 5 + n // 5 THEN 'validation' ELSE 'test' END AS split_name
    FROM feature_table
), train AS (
    SELECT * EXCLUDE (asset_id, trade_date, split_name) FROM named WHERE split_name = 'train'
), m AS (
    SELECT avg(COLUMNS(*)) FROM train HAVING count(*) > 0
), s AS (
    SELECT if(min(COLUMNS(*)) < max(COLUMNS(*)), stddev_pop(COLUMNS(*)), 1) FROM train
)
SELECT asset_id, trade_date, split_name,
       (f.close_price - m.close_price) / s.close_price AS close_price,
       (f.volume - m.volume) / s.volume AS volume,
       (f.trend - m.trend) / s.trend AS trend,
       (f.fg_index - m.fg_index) / s.fg_index AS fg_index,
       f.cluster,
       (f.log_return - m.log_return) / s.log_return AS log_return,
       (f.hl_spread - m.hl_spread) / s.hl_spread AS hl_spread,
       (f.momentum_3 - m.momentum_3) / s.momentum_3 AS momentum_3,
       (f.vol_change - m.vol_change) / s.vol_change AS vol_change,
       (f.rolling_std_5 - m.rolling_std_5) / s.rolling_std_5 AS rolling_std_5,
       f.volatility,
       (f.volatility - m.volatility) / s.volatility AS target
FROM named f, m, s
