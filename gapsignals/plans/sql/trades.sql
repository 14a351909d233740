-- Each usable trade once, with its New York date, clock time and five-minute interval.
SELECT DISTINCT trade_id, symbol, trade_time, price, shares, venue, reported_at,
    timezone('America/New_York', trade_time)::DATE AS trading_date,
    timezone('America/New_York', trade_time)::TIME AS clock,
    time_bucket(INTERVAL 5 MINUTE, trade_time) AS bar_time
FROM trade_ticks
WHERE symbol IS NOT NULL AND trade_time IS NOT NULL AND price > 0 AND shares > 0
