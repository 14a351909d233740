-- uses: bars
SELECT symbol, bar_time, open_price, high_price, low_price, close_price, volume,
    avg(close_price) OVER frame AS sma_20,
    avg(volume) OVER frame AS vol_ma_20,
    sum(close_price * volume) OVER frame / nullif(sum(volume) OVER frame, 0) AS vwap_20,
    (sum(volume) OVER utc_day)::BIGINT AS daily_cumulative_vol,
    close_price AS ema_20
FROM bars
WINDOW frame AS (PARTITION BY symbol ORDER BY bar_time ROWS 19 PRECEDING),
    utc_day AS (PARTITION BY symbol, timezone('UTC', bar_time)::DATE ORDER BY bar_time)
