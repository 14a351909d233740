-- Each day's volume in the pre-market and in all.
-- uses: bars
SELECT symbol, trading_date,
    coalesce(sum(volume) FILTER (clock >= '04:00' AND clock < '09:30'), 0)::BIGINT
        AS premarket_volume,
    coalesce(sum(volume), 0)::BIGINT AS day_volume
FROM bars
GROUP BY symbol, trading_date
