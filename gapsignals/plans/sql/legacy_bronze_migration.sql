SELECT *
FROM (
    SELECT *, 'CURRENT' AS origin FROM bronze_bars
    UNION ALL BY NAME
    SELECT * EXCLUDE (dividends, extracted_at), extracted_at AS load_time, 'LEGACY' AS origin
    FROM legacy_bars
)
QUALIFY row_number() OVER (PARTITION BY symbol, bar_time ORDER BY load_time DESC, origin) = 1
