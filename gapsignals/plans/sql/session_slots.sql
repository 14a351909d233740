-- Every five-minute slot of every session, numbered across sessions.
SELECT *, row_number() OVER (ORDER BY slot_time) AS slot
FROM (
    SELECT trading_date, unnest(range(opens_at, closes_at, INTERVAL 5 MINUTE)) AS slot_time
    FROM trading_days
)
