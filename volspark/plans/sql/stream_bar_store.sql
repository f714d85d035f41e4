-- uses: daily_bar_backup
SELECT * FROM daily_bar_backup
