-- uses: delivered_bars, high_water_marks, bronze_first_load
SELECT d.* EXCLUDE (row_id, fetched_at)
FROM delivered_bars d JOIN high_water_marks USING (symbol)
WHERE bar_time > high_water_mark
UNION ALL
SELECT * FROM bronze_first_load ANTI JOIN high_water_marks USING (symbol)
