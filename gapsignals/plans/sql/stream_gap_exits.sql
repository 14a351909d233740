-- uses: gap_fill_results_over_advancing_bars
SELECT symbol, bar_time, gap_pct, exit_price, pct_of_gap_filled, result
FROM gap_fill_results_over_advancing_bars
