-- uses: gold_gap_signals
SELECT * FROM gold_gap_signals
