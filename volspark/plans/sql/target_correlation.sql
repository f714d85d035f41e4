-- uses: feature_table
WITH figures AS (
    SELECT feature_name,
           CASE WHEN min(x) < max(x) AND min(volatility) < max(volatility)
                THEN corr(x, volatility) END AS correlation,
           count(*) AS n_rows
    FROM (UNPIVOT feature_table ON COLUMNS(* EXCLUDE (asset_id, trade_date, volatility))
          INTO NAME feature_name VALUE x)
    GROUP BY ALL
)
SELECT *, (row_number() OVER (ORDER BY correlation DESC NULLS LAST, feature_name))::INTEGER AS place
FROM figures
