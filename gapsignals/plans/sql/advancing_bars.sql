-- The bronze rows that lie after every row of their symbol that arrived before them.
SELECT * FROM bronze_bars
QUALIFY coalesce(bar_time > max(bar_time) OVER (
    PARTITION BY symbol ORDER BY load_time, bar_time
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
