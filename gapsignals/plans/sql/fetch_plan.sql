-- uses: high_water_marks
SELECT symbol, high_water_mark,
    floor((epoch_us(now) - epoch_us(high_water_mark)) / 3600e6)::BIGINT AS hours_behind,
    CASE
        WHEN delisted_on <= timezone('UTC', now)::DATE THEN 'SKIP'
        WHEN high_water_mark IS NULL THEN 'FIRST_LOAD'
        WHEN high_water_mark < now - INTERVAL 1440 HOUR THEN 'STALE'
        ELSE 'RESUME'
    END AS fetch_mode,
    CASE fetch_mode
        WHEN 'SKIP' THEN NULL
        WHEN 'RESUME' THEN high_water_mark
        ELSE now - INTERVAL 1440 HOUR
    END AS fetch_from
FROM (
    SELECT *, (SELECT max(load_time) FROM bronze_bars) AS now
    FROM watchlist FULL JOIN high_water_marks USING (symbol)
)
