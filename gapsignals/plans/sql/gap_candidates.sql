-- uses: candidate_bars
SELECT symbol, bar_time, strftime(timezone('UTC', bar_time), '%Y-%m-%d %H:%M') AS time_text,
    try_cast(COLUMNS('_price$')::VARCHAR AS DECIMAL(18, 2)),
    volume::DECIMAL(22, 2) AS volume,
    try_cast(gap_pct::VARCHAR AS DECIMAL(18, 2)) AS gap_pct,
    try_cast(prev_daily_sma_20::VARCHAR AS DECIMAL(18, 2)) AS sma_20_daily,
    try_cast(prev_daily_vol_ma_20::VARCHAR AS DECIMAL(22, 2)) AS vol_ma_20_daily
FROM candidate_bars
