-- uses: bar_gaps
WITH RECURSIVE gaps AS (
    SELECT symbol, bar_time, gap_pct, row_number() OVER (PARTITION BY symbol ORDER BY bar_time) AS n
    FROM bar_gaps
    WHERE abs(gap_pct) > 0.5
), walk AS (
    SELECT symbol, n, bar_time AS entered FROM gaps WHERE n = 1
    UNION ALL
    SELECT g.symbol, g.n, IF(bar_time >= entered + INTERVAL 1 HOUR, bar_time, entered)
    FROM walk w JOIN gaps g ON g.symbol = w.symbol AND g.n = w.n + 1
)
SELECT g.symbol, bar_time, gap_pct,
    row_number() OVER (PARTITION BY g.symbol ORDER BY bar_time) AS entry_number,
    count(*) - 1 AS skipped_gaps
FROM walk w JOIN gaps g ON g.symbol = w.symbol AND g.bar_time = w.entered
GROUP BY g.symbol, bar_time, gap_pct
