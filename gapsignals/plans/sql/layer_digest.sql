-- One row per symbol that sums up four reports.
-- uses: latest_bar, sma_deviation, gold_report, gap_candidates
SELECT b.symbol, bar_time, close_price, vwap_20,
    (SELECT avg(abs(deviation_pct)) FROM sma_deviation WHERE symbol = b.symbol) AS mean_abs_deviation_pct,
    (SELECT count(*) FROM gold_report WHERE symbol = b.symbol) AS gold_rows,
    (SELECT count(*) FROM gold_report WHERE symbol = b.symbol AND gap_filled_flag = 1) AS filled_gaps,
    trading_date, gap_percentage,
    (SELECT count(*) FROM gap_candidates WHERE symbol = b.symbol) AS candidate_count,
    (SELECT max(bar_time) FROM gap_candidates WHERE symbol = b.symbol) AS last_candidate_time
FROM latest_bar b LEFT JOIN gold_report g ON g.symbol = b.symbol AND recency = 1
