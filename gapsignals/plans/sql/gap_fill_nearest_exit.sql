-- uses: bar_gaps
WITH exits AS (
    SELECT g.symbol, g.bar_time, gap_pct, e.bar_time AS exit_time, e.close_price AS exit_price,
        (g.open_price - exit_price) / nullif(g.open_price - prev_candle_close::DOUBLE, 0) AS ratio
    FROM bar_gaps g
    LEFT JOIN bars e ON e.symbol = g.symbol AND e.close_price IS NOT NULL
        AND e.bar_time > g.bar_time AND e.bar_time <= g.bar_time + INTERVAL 1 HOUR
    WHERE abs(gap_pct) > 0.5
    QUALIFY row_number() OVER (PARTITION BY g.symbol, g.bar_time ORDER BY e.bar_time DESC) = 1
)
SELECT * EXCLUDE (ratio), ratio * 100 AS pct_of_gap_filled,
    CASE
        WHEN exit_time IS NULL THEN 'NO_EXIT'
        WHEN ratio >= 1 THEN 'FULL'
        WHEN ratio > 0 THEN 'PARTIAL'
        ELSE 'FAILED'
    END AS outcome
FROM exits
