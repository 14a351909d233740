-- uses: gold_gap_signals, day_volumes
SELECT symbol, trading_date, gap_percentage, prev_daily_vol_ma_20, premarket_volume, day_volume,
    IF(premarket_volume > prev_daily_vol_ma_20, 1, 0) AS premarket_above_avg,
    IF(day_volume > prev_daily_vol_ma_20, 1, 0) AS day_above_avg,
    premarket_volume / nullif(prev_daily_vol_ma_20, 0) AS premarket_ratio
FROM gold_gap_signals JOIN day_volumes USING (symbol, trading_date)
