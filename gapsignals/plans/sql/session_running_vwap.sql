-- uses: bars
SELECT symbol, bar_time, trading_date,
    coalesce(sum(volume) FILTER (close_price IS NOT NULL AND volume > 0) OVER so_far, 0)::BIGINT
        AS running_volume,
    sum(close_price * volume) FILTER (volume > 0) OVER so_far / running_volume AS running_vwap,
    close_price / nullif(running_vwap, 0) AS close_to_vwap
FROM bars
WINDOW so_far AS (PARTITION BY symbol, trading_date ORDER BY bar_time)
