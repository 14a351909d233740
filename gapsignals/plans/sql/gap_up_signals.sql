-- uses: gold_gap_signals
SELECT symbol, trading_date, g.pre_market_open, prev_regular_close, gap_percentage, sma_20_daily,
    daily_total_volume, daily_total_volume / nullif(prev_daily_vol_ma_20, 0) AS volume_ratio,
    gap_filled_flag
FROM gold_gap_signals g JOIN daily_summary USING (symbol, trading_date)
WHERE gap_percentage BETWEEN 2 AND 5 AND is_above_ma_20 = 1
    AND daily_total_volume > 1.2 * prev_daily_vol_ma_20
