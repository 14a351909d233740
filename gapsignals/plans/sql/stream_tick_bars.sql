-- uses: trades
WITH counted AS (SELECT * FROM trades WHERE reported_at <= trade_time + INTERVAL 10 MINUTE)
SELECT symbol, bar_time,
    first(price ORDER BY trade_time, trade_id) AS open_price,
    max(price) AS high_price, min(price) AS low_price,
    last(price ORDER BY trade_time, trade_id) AS close_price,
    sum(shares)::BIGINT AS volume, count(*) AS trade_count
FROM counted
WHERE bar_time + INTERVAL 15 MINUTE <= (SELECT max(trade_time) FROM counted)
GROUP BY symbol, bar_time
