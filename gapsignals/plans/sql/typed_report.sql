-- uses: fill_results, daily_moving_averages
SELECT symbol, bar_time,
    try_cast(b.open_price::VARCHAR AS DECIMAL(18, 2)) AS open_price,
    try_cast(b.high_price::VARCHAR AS DECIMAL(18, 2)) AS high_price,
    try_cast(b.low_price::VARCHAR AS DECIMAL(18, 2)) AS low_price,
    try_cast(b.close_price::VARCHAR AS DECIMAL(18, 2)) AS close_price,
    try_cast(volume AS DECIMAL(18, 0)) AS volume,
    r.gap_pct,
    try_cast(prev_daily_sma_20::VARCHAR AS DECIMAL(18, 2)) AS sma_20_daily,
    try_cast(prev_daily_vol_ma_20::VARCHAR AS DECIMAL(18, 2)) AS vol_ma_20_daily,
    try_cast(round(ratio) AS DECIMAL(18, 0)) AS fill_ratio,
    try_cast(pct_of_gap_filled::VARCHAR AS DECIMAL(18, 2)) AS pct_of_gap_filled,
    r.result, category_percentage
FROM fill_results r
JOIN held_gaps USING (symbol, bar_time, hold_minutes)
JOIN bars b USING (symbol, bar_time)
JOIN daily_moving_averages USING (symbol, trading_date)
WHERE hold_minutes = 60
