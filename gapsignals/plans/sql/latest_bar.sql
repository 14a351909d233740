-- uses: silver_indicators
SELECT * FROM silver_indicators QUALIFY bar_time = max(bar_time) OVER (PARTITION BY symbol)
