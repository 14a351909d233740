-- uses: gold_gap_signals, day_volumes
SELECT symbol, trading_date, gap_percentage, premarket_volume,
    premarket_volume / nullif(usual, 0) AS volume_ratio, gap_filled_flag
FROM gold_gap_signals
JOIN (
    SELECT *, avg(premarket_volume) OVER (
        PARTITION BY symbol ORDER BY trading_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS usual
    FROM day_volumes
) USING (symbol, trading_date)
WHERE gap_percentage BETWEEN 2 AND 5 AND is_above_ma_20 = 1 AND premarket_volume > 1.2 * usual
