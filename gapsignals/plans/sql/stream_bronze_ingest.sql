-- uses: feed_rows
SELECT * EXCLUDE (row_id)
FROM feed_rows ANTI JOIN bronze_bars USING (symbol, bar_time)
QUALIFY row_number() OVER (PARTITION BY symbol, bar_time ORDER BY fetched_at, row_id) = 1
