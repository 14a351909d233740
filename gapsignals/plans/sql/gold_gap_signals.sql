-- uses: daily_moving_averages
SELECT symbol, trading_date, pre_market_open, prev_regular_close,
    pre_market_open - prev_regular_close AS gap_value,
    gap_value / nullif(prev_regular_close, 0) * 100 AS gap_percentage,
    prev_daily_sma_20 AS sma_20_daily,
    IF(pre_market_open > sma_20_daily, 1, 0) AS is_above_ma_20,
    IF(prev_regular_close > sma_20_daily, 'UPWARD', 'DOWNWARD') AS daily_trend,
    IF(gap_value > 0 AND rth_low <= prev_regular_close
        OR gap_value < 0 AND rth_high >= prev_regular_close, 1, 0) AS gap_filled_flag,
    prev_daily_vol_ma_20, prev_daily_vwap_20
FROM daily_summary JOIN daily_moving_averages USING (symbol, trading_date)
WHERE gap_value IS NOT NULL
