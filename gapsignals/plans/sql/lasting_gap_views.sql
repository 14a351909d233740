-- uses: bar_gaps_over_loaded_bronze, gap_fill_results_over_loaded_bronze
SELECT symbol, ny_time::DATE AS trading_date, count(*) AS bar_count,
    count(*) FILTER (abs(g.gap_pct) > 0.5) AS gap_count,
    count(*) FILTER (result LIKE '%FULL%') AS full_count,
    count(*) FILTER (result LIKE '%PARTIAL%') AS partial_count,
    count(*) FILTER (result LIKE '%FAILED%') AS failed_count
FROM bar_gaps_over_loaded_bronze g
LEFT JOIN gap_fill_results_over_loaded_bronze USING (symbol, bar_time)
GROUP BY symbol, trading_date
