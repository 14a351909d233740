-- Each bar of the feed in its last version.
-- uses: feed_rows
SELECT * FROM feed_rows
QUALIFY row_number() OVER (PARTITION BY symbol, bar_time ORDER BY fetched_at DESC, row_id DESC) = 1
