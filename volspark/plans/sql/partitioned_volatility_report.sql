-- uses: volatility_report
SELECT * FROM volatility_report
