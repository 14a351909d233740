-- uses: gap_time_to_fill, signal_days
WITH RECURSIVE watched AS (
    SELECT signal, days_to_fill, coalesce(days_to_fill, last_session - trading_date)::INT AS age
    FROM gap_time_to_fill JOIN signal_days USING (symbol, trading_date) JOIN (
        SELECT symbol, max(trading_date) AS last_session FROM bars
        WHERE clock BETWEEN '09:30' AND '16:00' GROUP BY symbol
    ) USING (symbol)
    WHERE trading_date <= last_session
), steps AS (
    SELECT signal, days, count(*) AS open_gaps,
        count(*) FILTER (days_to_fill = days) AS filled_gaps,
        row_number() OVER (PARTITION BY signal ORDER BY days) AS step
    FROM (SELECT DISTINCT signal, days_to_fill AS days FROM watched) JOIN watched USING (signal)
    WHERE age >= days
    GROUP BY signal, days
), curve AS (
    SELECT *, filled_gaps / open_gaps AS filled_share FROM steps WHERE step = 1
    UNION ALL
    SELECT s.*, filled_share + (1 - filled_share) * s.filled_gaps / s.open_gaps
    FROM curve c JOIN steps s ON s.signal = c.signal AND s.step = c.step + 1
)
SELECT * EXCLUDE (step) FROM curve
