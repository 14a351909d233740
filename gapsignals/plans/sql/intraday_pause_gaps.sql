-- uses: trades
SELECT trade_id, symbol, lag(trade_time) OVER in_day AS paused_at, trade_time AS resumed_at,
    lag(price) OVER in_day AS price_before, price AS price_after,
    (price_after - price_before) / price_before * 100 AS gap_pct
FROM trades
WHERE clock BETWEEN '09:30' AND '16:00'
WINDOW in_day AS (PARTITION BY symbol, trading_date ORDER BY trade_time, trade_id)
QUALIFY resumed_at >= paused_at + INTERVAL 5 MINUTE AND abs(gap_pct)::VARCHAR::DECIMAL(38, 2) > 0.5
