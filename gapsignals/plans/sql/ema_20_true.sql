-- uses: bars
WITH RECURSIVE counted AS (
    SELECT symbol, bar_time, close_price,
        count(close_price) OVER (PARTITION BY symbol ORDER BY bar_time) AS n
    FROM bars
), averages AS (
    SELECT symbol, n, close_price AS ema FROM counted WHERE n = 1 AND close_price IS NOT NULL
    UNION ALL
    SELECT c.symbol, c.n, 2 / 21 * close_price + 19 / 21 * ema
    FROM averages a JOIN counted c ON c.symbol = a.symbol AND c.n = a.n + 1
    WHERE close_price IS NOT NULL
)
SELECT symbol, bar_time, close_price, ema AS ema_20
FROM counted LEFT JOIN averages USING (symbol, n)
