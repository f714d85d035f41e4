SELECT DISTINCT tick_id, asset_id, ts, if(isfinite(price), price, NULL) AS price,
       if(isfinite(volume), volume, NULL) AS volume
FROM market_ticks
