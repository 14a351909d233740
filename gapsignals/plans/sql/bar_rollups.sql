-- uses: bars
SELECT symbol, timeframe, period_start,
    first(open_price ORDER BY bar_time) FILTER (open_price IS NOT NULL) AS open_price,
    max(high_price) AS high_price, min(low_price) AS low_price,
    last(close_price ORDER BY bar_time) FILTER (close_price IS NOT NULL) AS close_price,
    sum(volume)::BIGINT AS volume, count(*) AS bar_count
FROM (
    SELECT *, '30m' AS timeframe, time_bucket(INTERVAL 30 MINUTE, bar_time) AS period_start FROM bars
    UNION ALL
    SELECT *, '1h', time_bucket(INTERVAL 1 HOUR, bar_time) FROM bars
    UNION ALL
    SELECT *, '1d', timezone('America/New_York', trading_date::TIMESTAMP) FROM bars
)
GROUP BY symbol, timeframe, period_start
