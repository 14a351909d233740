WITH loads AS (
    SELECT DISTINCT symbol, load_time FROM bronze_bars
), known AS (
    SELECT l.*, bar_time, open_price, close_price, timezone('America/New_York', bar_time) AS ny_time
    FROM loads l JOIN bronze_bars b ON b.symbol = l.symbol AND b.load_time <= l.load_time
    QUALIFY row_number() OVER (PARTITION BY l.symbol, l.load_time, bar_time ORDER BY b.load_time DESC) = 1
), days AS (
    SELECT symbol, load_time, ny_time::DATE AS trading_date,
        first(open_price ORDER BY bar_time) FILTER (ny_time::TIME >= '04:00') AS opening,
        last(close_price ORDER BY bar_time) FILTER (ny_time::TIME <= '16:00') AS closing
    FROM known
    GROUP BY ALL
), gaps AS (
    SELECT *, lag(closing) OVER (PARTITION BY symbol, load_time ORDER BY trading_date) AS previous
    FROM days
    QUALIFY opening - previous IS NOT NULL
)
SELECT symbol, load_time, trading_date,
    (opening - previous) / nullif(previous, 0) * 100 AS gap_percentage,
    CASE
        WHEN abs(gap_percentage) > 1 THEN IF(opening > previous, 'SHORT', 'LONG')
        WHEN trading_date IS NOT NULL THEN 'NO TRADE'
    END AS signal,
    (timezone('America/New_York', load_time)::DATE - trading_date)::INT AS days_behind
FROM loads LEFT JOIN gaps USING (symbol, load_time)
QUALIFY row_number() OVER (PARTITION BY symbol, load_time ORDER BY trading_date DESC) = 1
