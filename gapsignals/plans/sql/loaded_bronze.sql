-- Bronze after the daily load.
-- uses: bronze_incremental_ingest
SELECT * FROM bronze_bars UNION ALL BY NAME SELECT * FROM bronze_incremental_ingest
