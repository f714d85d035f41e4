-- uses: feature_table, training_splits
WITH cells AS (
    UNPIVOT (
        SELECT split_name = 'train' AS is_train,
               make_date(year(trade_date), if(month(trade_date) <= 6, 1, 7), 1) AS half_start,
               f.* EXCLUDE (asset_id, trade_date, volatility)
        FROM feature_table f
        JOIN (SELECT DISTINCT trade_date, split_name FROM training_splits) USING (trade_date)
    ) ON COLUMNS(* EXCLUDE (is_train, half_start))::DOUBLE INTO NAME feature_name VALUE x
), paired AS (
    SELECT h.half_start, feature_name, x, is_train
    FROM (SELECT DISTINCT half_start FROM cells WHERE NOT is_train) h
    JOIN cells c ON is_train OR c.half_start = h.half_start
), running AS (
    SELECT *, sum(is_train::INT) OVER up_to / sum(is_train::INT) OVER whole
              - sum(1 - is_train::INT) OVER up_to / sum(1 - is_train::INT) OVER whole AS gap,
           x NOT BETWEEN min(x) FILTER (is_train) OVER whole
                     AND max(x) FILTER (is_train) OVER whole AS is_outside
    FROM paired
    WINDOW whole AS (PARTITION BY half_start, feature_name),
           up_to AS (PARTITION BY half_start, feature_name ORDER BY x)
)
SELECT half_start, feature_name, count(*) FILTER (is_train) AS n_train,
       count(*) FILTER (NOT is_train) AS n_rows, max(abs(gap)) AS ks_distance,
       count(*) FILTER (is_outside) AS n_outside
FROM running GROUP BY half_start, feature_name
