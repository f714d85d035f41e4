-- uses: clean_panel
SELECT asset_id, trade_date, unnest(range(7)) AS column_no,
       unnest(['open_price', 'high_price', 'low_price', 'close_price', 'volume', 'trend',
               'fg_index']) AS column_name,
       unnest([open_price, high_price, low_price, close_price, volume, trend, fg_index]) AS x
FROM clean_panel
