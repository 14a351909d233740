-- uses: trades
SELECT symbol, trading_date,
    CASE WHEN clock < '09:30' THEN 'PRE' WHEN clock > '16:00' THEN 'POST' ELSE 'REGULAR' END AS day_phase,
    count(*) AS trade_count, sum(shares)::BIGINT AS volume, sum(price * shares) / volume AS vwap,
    max(price) AS high_price, min(price) AS low_price,
    last(price ORDER BY trade_time, trade_id) AS last_price
FROM trades
GROUP BY symbol, trading_date, day_phase
