-- uses: bars
WITH placed AS (
    SELECT *, IF(close_price IS NOT NULL AND volume > 0, volume, NULL) AS traded,
        row_number() OVER (PARTITION BY symbol ORDER BY bar_time) AS place
    FROM bars
), reaching AS (
    SELECT *, place - min(place) OVER (PARTITION BY symbol ORDER BY trading_date GROUPS 19 PRECEDING)
        AS reach
    FROM placed
)
SELECT symbol, bar_time, min(trading_date) OVER frame AS frame_start,
    count(*) OVER frame AS frame_bars, avg(close_price) OVER frame AS sma_20d,
    sum(close_price * traded) OVER frame / sum(traded) OVER frame AS vwap_20d
FROM reaching
WINDOW frame AS (PARTITION BY symbol ORDER BY bar_time ROWS reach PRECEDING)
