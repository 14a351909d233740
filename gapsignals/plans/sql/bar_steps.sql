-- Each bar with the close of the bar before it.
-- uses: bars
SELECT *, lag(close_price) OVER (PARTITION BY symbol ORDER BY bar_time) AS previous FROM bars
