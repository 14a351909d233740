-- Each large bar gap with its fill after each holding time.
-- uses: bar_gaps
SELECT g.*, e.bar_time IS NOT NULL AS has_exit, e.close_price AS exit_price,
    (g.open_price - exit_price) / nullif(g.open_price - prev_candle_close::DOUBLE, 0) AS ratio,
    IF(ratio >= 1, '✅ FULL FILL', IF(ratio > 0, '📈 PARTIAL FILL', '❌ FAILED (Trend Continued)'))
        AS result
FROM (SELECT *, unnest([15, 30, 60, 120]) AS hold_minutes FROM bar_gaps WHERE abs(gap_pct) > 0.5) g
LEFT JOIN bars e ON e.symbol = g.symbol AND e.bar_time = g.bar_time + to_minutes(hold_minutes)
