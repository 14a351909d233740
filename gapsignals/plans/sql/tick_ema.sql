-- uses: trades
WITH RECURSIVE counted AS (
    SELECT symbol, bar_time, price,
        row_number() OVER (PARTITION BY symbol ORDER BY trade_time, trade_id) AS n
    FROM trades
), averages AS (
    SELECT *, price AS ema FROM counted WHERE n = 1
    UNION ALL
    SELECT c.*, 2 / 21 * c.price + 19 / 21 * ema
    FROM averages a JOIN counted c ON c.symbol = a.symbol AND c.n = a.n + 1
)
SELECT symbol, bar_time, n AS trades_so_far, price AS last_price, ema AS ema_20
FROM averages
QUALIFY n = max(n) OVER (PARTITION BY symbol, bar_time)
