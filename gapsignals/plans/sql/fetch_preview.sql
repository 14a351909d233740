-- uses: feed_rows
SELECT symbol, fetched_at,
    (row_number() OVER (PARTITION BY symbol, fetched_at ORDER BY bar_time, row_id))::INT AS preview_rank,
    bar_time, open_price, close_price, volume,
    count(*) OVER (PARTITION BY symbol, fetched_at) AS captured_rows
FROM feed_rows
QUALIFY preview_rank <= 3
