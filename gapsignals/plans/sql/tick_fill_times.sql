-- uses: signal_days, trades
WITH marked AS (
    SELECT *, bool_or(IF(gap_value > 0, price <= prev_regular_close, price >= prev_regular_close))
        OVER (PARTITION BY symbol, trading_date ORDER BY trade_time, trade_id) AS filled
    FROM signal_days JOIN trades USING (symbol, trading_date)
    WHERE clock BETWEEN '09:30' AND '16:00'
)
SELECT symbol, trading_date,
    first(trade_id ORDER BY trade_time, trade_id) FILTER (filled) AS fill_trade_id,
    min(trade_time) FILTER (filled) AS fill_time,
    count(*) FILTER (NOT filled) AS trades_before,
    sum(IF(filled, 0, shares))::BIGINT AS shares_before,
    IF(gap_value > 0, max(price) FILTER (NOT filled), min(price) FILTER (NOT filled)) AS worst_price
FROM marked
GROUP BY symbol, trading_date, gap_value
