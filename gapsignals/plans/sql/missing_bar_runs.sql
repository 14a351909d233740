-- uses: session_slots
WITH lifetimes AS (
    SELECT symbol, min(bar_time) AS born, max(bar_time) AS ended FROM bronze_bars GROUP BY symbol
), missing AS (
    SELECT l.symbol, s.*, slot - row_number() OVER (PARTITION BY l.symbol ORDER BY slot) AS run
    FROM lifetimes l
    JOIN session_slots s ON slot_time BETWEEN born AND ended
    ANTI JOIN bronze_bars b ON b.symbol = l.symbol AND b.bar_time = s.slot_time
)
SELECT symbol, min(slot_time) AS first_missing, max(slot_time) AS last_missing,
    count(*) AS missing_bars, count(DISTINCT trading_date)::INT AS dates_touched
FROM missing
GROUP BY symbol, run
HAVING count(*) >= 12
