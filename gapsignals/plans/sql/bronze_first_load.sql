-- uses: delivered_bars
SELECT * EXCLUDE (row_id, fetched_at)
FROM delivered_bars d
WHERE bar_time >= (SELECT min(fetched_at) FROM feed_bars WHERE symbol = d.symbol) - INTERVAL 1440 HOUR
