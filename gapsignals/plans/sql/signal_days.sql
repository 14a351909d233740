-- The gold rows that call for a trade.
-- uses: gold_gap_signals
SELECT *, IF(gap_value > 0, 'SHORT', 'LONG') AS signal
FROM gold_gap_signals
WHERE abs(gap_percentage) > 1
