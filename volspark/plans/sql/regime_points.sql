-- uses: clean_panel, regime_centres
SELECT asset_id, trade_date, cluster,
       (close_price - mean['close_price']) / scale['close_price'] AS close_z,
       (volume - mean['volume']) / scale['volume'] AS volume_z,
       (trend - mean['trend']) / scale['trend'] AS trend_z,
       (fg_index - mean['fg_index']) / scale['fg_index'] AS fg_z,
       sqrt((close_z - centre['close_price']) ^ 2 + (volume_z - centre['volume']) ^ 2
            + (trend_z - centre['trend']) ^ 2 + (fg_z - centre['fg_index']) ^ 2) AS distance
FROM clean_panel, regime_centres WHERE distance IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY asset_id, trade_date ORDER BY distance, cluster) = 1
