-- uses: bar_steps
SELECT symbol, bar_time, ny_time, open_price, close_price,
    try_cast(previous::VARCHAR AS DECIMAL(18, 2)) AS prev_candle_close,
    try_cast(coalesce(
        sum(close_price * volume) OVER frame / nullif(sum(volume) OVER frame, 0),
        avg(close_price) OVER frame)::VARCHAR AS DECIMAL(18, 2)) AS hybrid_vma_20,
    try_cast((previous - open_price)::VARCHAR AS DECIMAL(18, 2)) AS gap_size,
    try_cast(((previous - open_price) / nullif(previous, 0) * 100)::VARCHAR AS DECIMAL(18, 2))
        AS gap_pct
FROM bar_steps
WINDOW frame AS (PARTITION BY symbol ORDER BY bar_time ROWS 19 PRECEDING)
