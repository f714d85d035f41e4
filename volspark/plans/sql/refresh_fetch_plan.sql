WITH starts AS (
    SELECT asset_id, max(trade_date) - 6 AS first_day FROM panel_history GROUP BY ALL
), offsets AS (
    SELECT *, unnest(range(0, DATE '2025-07-28' - first_day, 91))::INTEGER AS shift FROM starts
), chunks AS (
    SELECT asset_id, shift // 91 AS chunk_no, first_day + shift AS chunk_start,
           least(chunk_start + 90, DATE '2025-07-28') AS chunk_end
    FROM offsets
)
SELECT c.*, count(DISTINCT trade_date) AS stored_days
FROM chunks c
LEFT JOIN panel_history p
    ON p.asset_id = c.asset_id AND trade_date BETWEEN chunk_start AND chunk_end
GROUP BY ALL
