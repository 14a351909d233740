-- uses: trades
SELECT symbol, bar_time,
    first(price ORDER BY trade_time, trade_id) AS open_price,
    max(price) AS high_price, min(price) AS low_price,
    last(price ORDER BY trade_time, trade_id) AS close_price,
    sum(shares)::BIGINT AS volume, count(*) AS trade_count, sum(price * shares) / volume AS vwap
FROM trades
GROUP BY symbol, bar_time
