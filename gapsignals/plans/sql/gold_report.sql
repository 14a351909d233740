-- uses: gold_gap_signals
SELECT symbol, trading_date,
    (row_number() OVER (PARTITION BY symbol ORDER BY trading_date DESC))::INT AS recency,
    pre_market_open,
    try_cast(prev_regular_close::VARCHAR AS DECIMAL(18, 2)) AS prev_regular_close,
    try_cast(gap_value::VARCHAR AS DECIMAL(18, 2)) AS gap_value,
    try_cast(gap_percentage::VARCHAR AS DECIMAL(18, 2)) AS gap_percentage,
    is_above_ma_20, daily_trend, gap_filled_flag, prev_daily_vol_ma_20,
    try_cast(prev_daily_vwap_20::VARCHAR AS DECIMAL(18, 2)) AS prev_daily_vwap_20
FROM gold_gap_signals
