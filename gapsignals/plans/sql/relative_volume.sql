-- uses: bars
WITH numbered AS (
    SELECT symbol, bar_time, clock, greatest(coalesce(volume, 0), 0) AS shares,
        dense_rank() OVER (PARTITION BY symbol ORDER BY trading_date) AS day
    FROM bars
), totals AS (
    SELECT b.symbol, b.bar_time, nullif(least(b.day - 1, 20), 0) AS days,
        sum(IF(o.day = b.day, o.shares, 0)) AS own, sum(IF(o.day < b.day, o.shares, 0)) AS earlier
    FROM numbered b
    JOIN numbered o ON o.symbol = b.symbol AND o.day BETWEEN b.day - 20 AND b.day AND o.clock <= b.clock
    GROUP BY b.symbol, b.bar_time, b.day
)
SELECT symbol, bar_time, own::BIGINT AS volume_so_far, earlier / days AS usual_volume,
    own / nullif(usual_volume, 0) AS volume_ratio,
    coalesce(own * days * 10 > earlier * 12, false) AS high_volume
FROM totals
