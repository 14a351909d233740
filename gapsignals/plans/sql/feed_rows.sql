-- Each feed row that has a time, once, with NaN as null.
SELECT DISTINCT row_id, symbol, bar_time,
    IF(isnan(open_price), NULL, open_price) AS open_price,
    IF(isnan(high_price), NULL, high_price) AS high_price,
    IF(isnan(low_price), NULL, low_price) AS low_price,
    IF(isnan(close_price), NULL, close_price) AS close_price,
    volume, fetched_at
FROM feed_bars
WHERE bar_time IS NOT NULL
