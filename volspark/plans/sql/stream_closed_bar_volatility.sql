-- uses: clean_ticks
-- Of the returns so far, all but the last 150 weigh less than 1e-26 together.
WITH ticks AS (
    SELECT *, received_at >= ts AND received_at < ts + INTERVAL 24 HOURS AS is_timely
    FROM clean_ticks JOIN (SELECT DISTINCT tick_id, received_at FROM market_ticks) USING (tick_id)
), bars AS (
    SELECT asset_id, ts::DATE AS trade_date,
           first(price ORDER BY ts, tick_id) FILTER (is_timely AND price IS NOT NULL) AS open_price,
           max(price) FILTER (is_timely) AS high_price, min(price) FILTER (is_timely) AS low_price,
           last(price ORDER BY ts, tick_id) FILTER (is_timely AND price IS NOT NULL) AS close_price,
           coalesce(sum(volume) FILTER (is_timely), 0) AS volume,
           count(*) FILTER (is_timely) AS n_ticks, count(*) FILTER (NOT is_timely) AS n_rejected
    FROM ticks
    WHERE ts::DATE + INTERVAL 48 HOURS <= (SELECT max(ts) FROM ticks WHERE is_timely)
    GROUP BY ALL HAVING close_price IS NOT NULL
), steps AS (
    SELECT *, row_number() OVER in_time AS row_no, lag(close_price) OVER in_time AS previous,
           CASE WHEN close_price > 0 AND previous > 0 THEN ln(close_price / previous) END
               AS log_return
    FROM bars WINDOW in_time AS (PARTITION BY asset_id ORDER BY trade_date)
), counted AS (
    SELECT *, count(log_return) OVER (PARTITION BY asset_id ORDER BY row_no) AS n FROM steps
), weighted AS (
    SELECT a.asset_id, a.trade_date, b.log_return AS x, pow(2 / 3, a.row_no - b.row_no) AS w,
           sum(w * x) OVER own / sum(w) OVER own AS mean
    FROM (SELECT *, unnest(range(n - 149, n + 1)) AS earlier FROM counted) a
    JOIN counted b ON b.asset_id = a.asset_id AND b.n = a.earlier AND b.log_return IS NOT NULL
    WINDOW own AS (PARTITION BY a.asset_id, a.trade_date)
), deviations AS (
    SELECT asset_id, trade_date,
           sqrt(sum(w * (x - mean) ^ 2) / (sum(w) - sum(w * w) / sum(w))) AS volatility
    FROM weighted GROUP BY ALL HAVING count(*) > 1
)
SELECT * EXCLUDE (row_no, previous) FROM steps LEFT JOIN deviations USING (asset_id, trade_date)
