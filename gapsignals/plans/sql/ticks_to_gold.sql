-- uses: gold_gap_signals_over_bronze_from_trades
SELECT * REPLACE (
    IF(pre_market_open / sma_20_daily > 1 + 1e-12, 1, 0) AS is_above_ma_20,
    IF(prev_regular_close / sma_20_daily > 1 + 1e-12, 'UPWARD', 'DOWNWARD') AS daily_trend)
FROM gold_gap_signals_over_bronze_from_trades
