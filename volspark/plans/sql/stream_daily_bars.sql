-- uses: tick_daily_bars
SELECT * FROM tick_daily_bars
