-- uses: silver_indicators_over_merged_bronze
SELECT s.*
FROM silver_indicators_over_merged_bronze s JOIN merged_bronze USING (symbol, bar_time)
QUALIFY bool_or(is_changed) OVER (PARTITION BY symbol ORDER BY bar_time ROWS 19 PRECEDING)
    OR bool_or(is_changed) OVER (PARTITION BY symbol, timezone('UTC', bar_time)::DATE ORDER BY bar_time)
