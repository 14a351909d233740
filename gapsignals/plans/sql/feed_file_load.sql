-- uses: file_lines
SELECT symbol, try_cast(stamp AS TIMESTAMPTZ) AS bar_time,
    try_cast(nullif(prices[1], 'NaN') AS DOUBLE) AS open_price,
    try_cast(nullif(prices[2], 'NaN') AS DOUBLE) AS high_price,
    try_cast(nullif(prices[3], 'NaN') AS DOUBLE) AS low_price,
    try_cast(nullif(prices[4], 'NaN') AS DOUBLE) AS close_price,
    try_cast(shares AS BIGINT) AS volume,
    file_id
FROM file_lines
WHERE is_good
QUALIFY row_number() OVER (
    PARTITION BY symbol, bar_time ORDER BY fetched_at DESC, file_id DESC, line_number DESC) = 1
