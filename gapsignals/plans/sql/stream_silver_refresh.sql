-- uses: silver_indicators
SELECT * FROM silver_indicators
