-- uses: clean_ticks
-- Of the returns so far, all but the last 150 weigh less than 1e-26 together.
WITH steps AS (
    SELECT tick_id, asset_id, row_number() OVER in_time AS row_no,
           lag(price) OVER in_time AS previous,
           CASE WHEN price > 0 AND previous > 0 THEN ln(price / previous) END AS log_return
    FROM clean_ticks WHERE price IS NOT NULL
    WINDOW in_time AS (PARTITION BY asset_id ORDER BY ts, tick_id)
), counted AS (
    SELECT *, count(log_return) OVER (PARTITION BY asset_id ORDER BY row_no) AS n FROM steps
), weighted AS (
    SELECT a.tick_id, b.log_return AS x, pow(2 / 3, a.row_no - b.row_no) AS w,
           sum(w * x) OVER own / sum(w) OVER own AS mean
    FROM (SELECT *, unnest(range(n - 149, n + 1)) AS earlier FROM counted) a
    JOIN counted b ON b.asset_id = a.asset_id AND b.n = a.earlier AND b.log_return IS NOT NULL
    WINDOW own AS (PARTITION BY a.tick_id)
), deviations AS (
    SELECT tick_id, sqrt(sum(w * (x - mean) ^ 2) / (sum(w) - sum(w * w) / sum(w))) AS volatility
    FROM weighted GROUP BY ALL HAVING count(*) > 1
)
SELECT tick_id, asset_id, log_return, volatility FROM steps LEFT JOIN deviations USING (tick_id)
