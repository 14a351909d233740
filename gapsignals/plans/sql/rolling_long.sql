-- uses: bars
SELECT symbol, bar_time, (count(*) OVER frame)::INT AS frame_bars,
    avg(close_price) OVER frame AS sma_long,
    sum(close_price * volume) OVER frame AS weighted_sum,
    (sum(volume) OVER frame)::BIGINT AS total_volume,
    coalesce(weighted_sum / nullif(total_volume, 0), sma_long) AS hybrid_long
FROM bars
WINDOW frame AS (PARTITION BY symbol ORDER BY bar_time ROWS 1559 PRECEDING)
