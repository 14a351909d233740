-- uses: daily_moving_averages
SELECT symbol, trading_date,
    greatest(rth_high - rth_low, abs(rth_high - prev_regular_close), abs(rth_low - prev_regular_close))
        AS true_range,
    (regular_close - prev_regular_close) / nullif(prev_regular_close, 0) * 100 AS return_pct,
    avg(true_range) OVER earlier AS prev_atr_20,
    stddev_samp(return_pct) OVER earlier AS prev_stddev_20,
    (pre_market_open - prev_regular_close) / nullif(prev_atr_20, 0) AS gap_in_atr
FROM daily_summary JOIN daily_moving_averages USING (symbol, trading_date)
WINDOW earlier AS (PARTITION BY symbol ORDER BY trading_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
