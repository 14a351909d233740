-- uses: bronze_upsert, high_water_marks
SELECT symbol, bar_time, IF(change_kind = 'INSERTED', 'LATE', 'CORRECTED') AS finding,
    b.close_price AS stored_close, d.close_price AS feed_close,
    b.volume AS stored_volume, d.volume AS feed_volume, fetched_at
FROM bronze_upsert
JOIN high_water_marks USING (symbol)
JOIN delivered_bars d USING (symbol, bar_time)
LEFT JOIN bars b USING (symbol, bar_time)
WHERE change_kind <> 'UNCHANGED' AND bar_time <= high_water_mark
