-- uses: gap_fill_results
SELECT
    CASE
        WHEN gap_time::TIME = '04:00' THEN 'OVERNIGHT'
        WHEN gap_time::TIME BETWEEN '09:30' AND '16:00' THEN 'REGULAR'
        ELSE 'EXTENDED'
    END AS day_phase,
    IF(gap_pct < 0, 'UP', 'DOWN') AS direction, result, count(*) AS gap_count,
    ((20000 * count(*) // (sum(count(*)) OVER (PARTITION BY day_phase, direction))::BIGINT + 1)
        // 2 * 0.01)::DECIMAL(18, 2) AS share_pct
FROM gap_fill_results
GROUP BY day_phase, direction, result
