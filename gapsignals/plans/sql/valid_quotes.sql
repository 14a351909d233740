-- The quote in force from each instant on.
SELECT symbol, quote_time, bid, ask, timezone('America/New_York', quote_time)::DATE AS quote_date
FROM quotes
WHERE bid > 0 AND bid <= ask AND quote_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, quote_time ORDER BY quote_id DESC) = 1
