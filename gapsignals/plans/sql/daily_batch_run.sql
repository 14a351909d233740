-- uses: gold_gap_signals_over_loaded_bronze, scan_signals_over_loaded_bronze
SELECT symbol,
    (SELECT count(*) FROM bronze_incremental_ingest WHERE symbol = s.symbol) AS appended_bars,
    silver_rows,
    (SELECT count(*) FROM gold_gap_signals_over_loaded_bronze WHERE symbol = s.symbol) AS gold_rows,
    high_water_mark, trading_date, gap_percentage, signal
FROM (
    SELECT symbol, count(DISTINCT bar_time) AS silver_rows, max(bar_time) AS high_water_mark
    FROM loaded_bronze
    GROUP BY symbol
) s
LEFT JOIN scan_signals_over_loaded_bronze USING (symbol)
