SELECT symbol, bar_time, count(*) AS row_count, count(DISTINCT load_time) AS load_count,
    min(load_time) AS first_load, max(load_time) AS last_load,
    count(DISTINCT (open_price, high_price, low_price, close_price, volume)) AS version_count
FROM bronze_bars
GROUP BY symbol, bar_time
HAVING count(*) > 1
