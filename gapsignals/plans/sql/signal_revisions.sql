-- uses: scan_replay_by_load, gold_gap_signals
SELECT symbol, load_time, trading_date, s.gap_percentage, signal,
    g.gap_percentage AS final_gap_percentage,
    IF(abs(g.gap_percentage) > 1, IF(gap_value > 0, 'SHORT', 'LONG'), 'NO TRADE') AS final_signal,
    signal <> final_signal AS overturned
FROM scan_replay_by_load s LEFT JOIN gold_gap_signals g USING (symbol, trading_date)
WHERE s.gap_percentage IS DISTINCT FROM g.gap_percentage
