-- uses: bars
WITH neighbours AS (
    SELECT *, lag(close_price) OVER in_order AS close_before,
        lead(close_price) OVER in_order AS close_after
    FROM bars
    WINDOW in_order AS (PARTITION BY symbol ORDER BY bar_time)
)
SELECT symbol, bar_time, price_column, price, close_before, close_after,
    CASE
        WHEN price > close_before AND price > close_after THEN
            least((price - close_before) / close_before, (price - close_after) / close_after)
        WHEN price < close_before AND price < close_after THEN
            greatest((price - close_before) / close_before, (price - close_after) / close_after)
    END * 100 AS spike_pct
FROM neighbours UNPIVOT (price FOR price_column IN (open_price, high_price, low_price, close_price))
WHERE close_before > 0 AND price > 0 AND close_after > 0 AND abs(spike_pct) > 10
