-- uses: daily_moving_averages
SELECT symbol, bar_time,
    (row_number() OVER (PARTITION BY symbol ORDER BY bar_time DESC))::INT AS recency,
    close_price, prev_daily_sma_20 AS sma_20_daily, close_price - sma_20_daily AS deviation_value,
    deviation_value / nullif(sma_20_daily, 0) * 100 AS deviation_pct
FROM bars JOIN daily_moving_averages USING (symbol, trading_date)
QUALIFY recency <= 100
