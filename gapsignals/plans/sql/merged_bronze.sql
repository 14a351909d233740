-- Bronze after the whole feed has been merged into it.
-- uses: bronze_upsert
SELECT * EXCLUDE (change_kind), change_kind <> 'UNCHANGED' AS is_changed, bar_time AS load_time
FROM bronze_upsert
