-- `isnan` will not do: DuckDB answers it from Parquet statistics, which leave NaN out.
SELECT DISTINCT asset_id, trade_date,
       if(isfinite(open_price), open_price, NULL) AS open_price,
       if(isfinite(high_price), high_price, NULL) AS high_price,
       if(isfinite(low_price), low_price, NULL) AS low_price,
       if(isfinite(close_price), close_price, NULL) AS close_price,
       if(isfinite(volume), volume, NULL) AS volume,
       trend,
       if(isfinite(fg_index), fg_index, NULL) AS fg_index
FROM panel_history
