-- Each bar as its newest load has it, with its New York date and clock time.
SELECT *,
    timezone('America/New_York', bar_time) AS ny_time,
    ny_time::DATE AS trading_date,
    ny_time::TIME AS clock,
    open_price > 0 AND high_price > 0 AND low_price > 0 AND close_price > 0 AS is_priced
FROM bronze_bars
QUALIFY row_number() OVER (PARTITION BY symbol, bar_time ORDER BY load_time DESC) = 1
