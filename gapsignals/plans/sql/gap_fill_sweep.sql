-- uses: held_gaps
SELECT min_gap_pct::DECIMAL(3, 1) AS min_gap_pct, grid.hold_minutes,
    count(symbol) AS gap_count,
    count(*) FILTER (NOT has_exit) AS no_exit_count,
    count(*) FILTER (ratio >= 1) AS full_count,
    count(*) FILTER (ratio > 0 AND ratio < 1) AS partial_count,
    gap_count - no_exit_count - full_count - partial_count AS failed_count,
    (full_count + partial_count) / nullif(gap_count - no_exit_count, 0) AS reversion_rate
FROM (
    SELECT *, unnest([15, 30, 60, 120]) AS hold_minutes
    FROM (SELECT unnest([0.5, 1.0, 2.0, 5.0]) AS min_gap_pct)
) grid
LEFT JOIN held_gaps h ON h.hold_minutes = grid.hold_minutes AND abs(gap_pct) > min_gap_pct
GROUP BY grid.min_gap_pct, grid.hold_minutes
