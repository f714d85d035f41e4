-- uses: regime_points
SELECT cluster, count(*) AS n_rows, count(DISTINCT asset_id) AS n_assets,
       count(*) / (SELECT count(*) FROM regime_points) AS row_share, avg(close_z) AS close_z,
       avg(volume_z) AS volume_z, avg(trend_z) AS trend_z, avg(fg_z) AS fg_z
FROM regime_points GROUP BY cluster
