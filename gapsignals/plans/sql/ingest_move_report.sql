-- uses: bronze_incremental_ingest
SELECT symbol, count(*) AS new_bars, min(bar_time) AS loaded_from, max(bar_time) AS loaded_until,
    first(close_price ORDER BY bar_time) AS start_close,
    last(close_price ORDER BY bar_time) AS end_close,
    (end_close - start_close) / nullif(start_close, 0) * 100 AS move_pct
FROM bronze_incremental_ingest
GROUP BY symbol
HAVING count(*) >= 2
