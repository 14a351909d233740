-- The outcomes of all holding times, each with its share among the symbol's outcomes.
-- uses: held_gaps
SELECT hold_minutes, symbol, bar_time, ny_time AS gap_time, gap_pct, exit_price,
    ratio * 100 AS pct_of_gap_filled, result,
    ((20000 * count(*) OVER alike // count(*) OVER all_gaps + 1) // 2 * 0.01)::DECIMAL(18, 2)
        AS category_percentage
FROM held_gaps
WHERE has_exit
WINDOW alike AS (PARTITION BY hold_minutes, symbol, result),
    all_gaps AS (PARTITION BY hold_minutes, symbol)
