-- uses: bars
SELECT symbol, trading_date AS trade_date, sum(close_price * volume) / sum(volume) AS vwap,
    avg(vwap) OVER (PARTITION BY symbol ORDER BY trading_date ROWS 19 PRECEDING) AS vwma_20d
FROM bars
WHERE volume > 0
GROUP BY symbol, trading_date
