-- uses: gold_gap_signals_over_merged_bronze
SELECT *
FROM gold_gap_signals_over_merged_bronze
SEMI JOIN (
    SELECT symbol, timezone('America/New_York', bar_time)::DATE AS trading_date
    FROM merged_bronze
    GROUP BY symbol, trading_date
    QUALIFY bool_or(bool_or(is_changed))
        OVER (PARTITION BY symbol ORDER BY trading_date ROWS 20 PRECEDING)
) USING (symbol, trading_date)
