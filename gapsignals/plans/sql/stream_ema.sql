-- uses: ema_20_true_over_advancing_closes
SELECT symbol, bar_time, row_number() OVER (PARTITION BY symbol ORDER BY bar_time) AS bar_number,
    close_price, ema_20
FROM ema_20_true_over_advancing_closes
