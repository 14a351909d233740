-- uses: trades
SELECT coalesce(venue, 'unknown') AS venue, trading_date, count(*) AS trade_count,
    count(*) FILTER (reported_at > trade_time + INTERVAL 1 SECOND) AS over_1_second,
    count(*) FILTER (reported_at > trade_time + INTERVAL 1 MINUTE) AS over_1_minute,
    count(*) FILTER (reported_at > trade_time + INTERVAL 10 MINUTE) AS over_10_minutes,
    count(*) FILTER (reported_at > trade_time + INTERVAL 1 HOUR) AS over_1_hour,
    max(epoch_us(reported_at) - epoch_us(trade_time)) / 1e6 AS longest_delay_seconds
FROM trades
GROUP BY ALL
