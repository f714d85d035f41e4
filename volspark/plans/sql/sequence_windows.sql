-- uses: sequence_steps
SELECT w.asset_id, w.trade_date, w.split_name, list(s.step ORDER BY s.row_no) AS inputs, w.target
FROM sequence_steps w
JOIN sequence_steps s ON s.asset_id = w.asset_id AND s.split_name = w.split_name
                     AND s.row_no BETWEEN w.row_no - 20 AND w.row_no - 1
GROUP BY ALL HAVING count(*) = 20
