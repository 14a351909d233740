-- Each signal and exit rule with its gross return, its two costs and its net return.
-- uses: reversion_exits, valid_quotes
WITH entries AS (
    SELECT symbol, trading_date, min(bar_time) AS entered FROM bars WHERE clock >= '04:00' GROUP BY ALL
), positions AS (
    SELECT * FROM reversion_exits JOIN entries USING (symbol, trading_date)
)
SELECT exit_rule, signal, trading_date, return_pct AS gross,
    100 * (a.ask - a.bid) / (a.ask + a.bid) + 100 * (b.ask - b.bid) / (b.ask + b.bid) AS spread,
    IF(signal = 'LONG', 0, (
        SELECT last(daily_fee_pct ORDER BY fee_date, fee_id) FROM borrow_fees f
        WHERE f.symbol = p.symbol AND fee_date <= trading_date AND daily_fee_pct >= 0
    )) AS borrow,
    gross - spread AS before_borrowing
FROM positions p
ASOF LEFT JOIN valid_quotes a ON a.symbol = p.symbol AND entered >= a.quote_time
ASOF LEFT JOIN valid_quotes b ON b.symbol = p.symbol AND exit_time >= b.quote_time
