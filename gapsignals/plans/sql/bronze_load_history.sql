WITH versions AS (
    SELECT symbol, bar_time, load_time, count(*) AS copies,
        (open_price, high_price, low_price, close_price, volume)::VARCHAR AS content
    FROM bronze_bars
    GROUP BY ALL
), compared AS (
    SELECT *, lag(content) OVER (PARTITION BY symbol, bar_time ORDER BY load_time) AS previous,
        max(bar_time) OVER (PARTITION BY symbol ORDER BY load_time
            GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM versions
)
SELECT symbol, load_time,
    count(*) FILTER (mark IS NULL OR bar_time > mark) AS new_bars,
    count(*) FILTER (bar_time <= mark AND previous IS NULL) AS late_bars,
    count(*) FILTER (content <> previous) AS corrected_bars,
    count(*) FILTER (content = previous) AS unchanged_bars,
    (sum(copies) - count(*))::BIGINT AS extra_copies
FROM compared
GROUP BY symbol, load_time
