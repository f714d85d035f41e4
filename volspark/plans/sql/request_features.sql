-- uses: tick_daily_bars, sentiment_load, trend_chunk_stitch, regime_centres
WITH requests AS (
    SELECT request_id, asset_id,
           CASE WHEN regexp_full_match(date_text, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
                 AND date_text NOT LIKE '%0000-%' THEN try_cast(date_text AS DATE) END AS asked
    FROM report_requests
), lagged AS (
    SELECT request_id, r.asset_id, asked, trade_date AS bar_date, close_price, volume,
           lag(close_price) OVER in_time AS previous,
           CASE WHEN close_price > 0 AND previous > 0 THEN ln(close_price / previous) END
               AS log_return,
           high_price - low_price AS hl_spread,
           close_price - lag(close_price, 3) OVER in_time AS momentum_3,
           volume - lag(volume) OVER in_time AS vol_change, close_price - open_price AS co_spread
    FROM requests r
    JOIN tick_daily_bars b ON b.asset_id = r.asset_id AND asked - trade_date BETWEEN 1 AND 90
    WINDOW in_time AS (PARTITION BY request_id ORDER BY trade_date)
), latest AS (
    SELECT *, if(count(log_return) OVER five = 5, stddev_samp(log_return) OVER five, 0)
                  AS rolling_std_5
    FROM lagged WINDOW five AS (PARTITION BY request_id ORDER BY bar_date ROWS 4 PRECEDING)
    QUALIFY bar_date = max(bar_date) OVER (PARTITION BY request_id)
), signalled AS (
    SELECT l.*, coalesce(last_trend, 0) AS trend, coalesce(s.fg_index, 0) AS fg_index
    FROM latest l
    LEFT JOIN trend_chunk_stitch t ON t.asset_id = l.asset_id AND t.trade_date = asked
    ASOF LEFT JOIN sentiment_load s ON bar_date >= s.trade_date
), answered AS (
    SELECT request_id, bar_date, close_price, volume, trend, fg_index, cluster,
           coalesce(log_return, 0) AS log_return, hl_spread, coalesce(momentum_3, 0) AS momentum_3,
           coalesce(vol_change, 0) AS vol_change, rolling_std_5, co_spread
    FROM signalled, regime_centres
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY
        ((close_price - mean['close_price']) / scale['close_price'] - centre['close_price']) ^ 2
        + ((volume - mean['volume']) / scale['volume'] - centre['volume']) ^ 2
        + ((trend - mean['trend']) / scale['trend'] - centre['trend']) ^ 2
        + ((fg_index - mean['fg_index']) / scale['fg_index'] - centre['fg_index']) ^ 2, cluster) = 1
)
SELECT request_id,
       CASE WHEN asked IS NULL THEN 'bad_date' WHEN bar_date IS NULL THEN 'no_data' ELSE 'ok' END
           AS outcome,
       a.* EXCLUDE (request_id)
FROM requests LEFT JOIN answered a USING (request_id)
