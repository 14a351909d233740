SELECT *, count(*) OVER (PARTITION BY symbol, bar_time) - 1 AS removed_rows
FROM bronze_bars
QUALIFY row_number() OVER (PARTITION BY symbol, bar_time ORDER BY load_time DESC) = 1
