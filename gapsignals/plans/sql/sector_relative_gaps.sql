-- uses: gold_gap_signals
SELECT *, median(gap_percentage) OVER market AS market_gap,
    median(gap_percentage) OVER peers AS sector_gap, count(*) OVER peers AS sector_size,
    gap_percentage - sector_gap AS excess_gap,
    avg((gap_percentage > 0)::INT) OVER market AS market_up_share
FROM (
    SELECT symbol, trading_date,
        IF(trim(sector, ' ') <> '', lower(trim(sector, ' ')), 'unknown') AS sector, gap_percentage
    FROM gold_gap_signals LEFT JOIN watchlist USING (symbol)
    WHERE gap_percentage IS NOT NULL
)
WINDOW market AS (PARTITION BY trading_date), peers AS (PARTITION BY trading_date, sector)
