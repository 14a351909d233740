-- uses: trades, daily_summary
WITH deciding AS (
    SELECT * FROM trades WHERE clock >= '04:00'
    QUALIFY row_number() OVER (PARTITION BY symbol, trading_date ORDER BY reported_at, trade_id) = 1
)
SELECT t.symbol, t.trading_date, trade_id, trade_time, price, regular_close AS prev_regular_close,
    (price - regular_close) / nullif(regular_close, 0) * 100 AS gap_percentage,
    IF(price > regular_close, 'SHORT', 'LONG') AS signal
FROM deciding t JOIN daily_summary d ON d.symbol = t.symbol AND d.trading_date < t.trading_date
QUALIFY d.trading_date = max(d.trading_date) OVER (PARTITION BY trade_id) AND abs(gap_percentage) > 1
