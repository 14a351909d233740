-- uses: bars
WITH calendar AS (
    SELECT *, lag(trading_date) OVER (ORDER BY trading_date) AS prev_date FROM trading_days
), sessions AS (
    SELECT symbol, trading_date, prev_date, first(open_price ORDER BY bar_time) AS opening,
        last(close_price ORDER BY bar_time) AS closing, min(low_price) AS low, max(high_price) AS high
    FROM bars JOIN calendar USING (trading_date)
    WHERE is_priced AND bar_time >= opens_at AND bar_time < closes_at
    GROUP BY ALL
)
SELECT s.symbol, s.trading_date, (s.trading_date - s.prev_date)::INT AS days_since_prev,
    s.opening AS session_open, p.closing AS prev_session_close,
    (s.opening - p.closing) / p.closing * 100 AS gap_percentage,
    s.opening > p.closing AND s.low <= p.closing OR s.opening < p.closing AND s.high >= p.closing
        AS gap_filled
FROM sessions s JOIN sessions p ON p.symbol = s.symbol AND p.trading_date = s.prev_date
