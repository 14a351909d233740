-- uses: trades
SELECT trade_id, symbol, trade_time, price, lag(price) OVER frame AS prev_price,
    avg(price) OVER frame AS sma_20,
    sum(price * shares) OVER frame / sum(shares) OVER frame AS vwap_20,
    (sum(shares) OVER so_far)::BIGINT AS cumulative_shares
FROM trades
WINDOW frame AS (PARTITION BY symbol ORDER BY trade_time, trade_id ROWS 19 PRECEDING),
    so_far AS (PARTITION BY symbol, trading_date ORDER BY trade_time, trade_id)
