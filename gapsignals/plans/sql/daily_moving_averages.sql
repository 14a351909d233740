-- uses: daily_summary
SELECT symbol, trading_date,
    avg(regular_close) OVER through_today AS daily_sma_20,
    avg(daily_total_volume) OVER through_today AS daily_vol_ma_20,
    avg(daily_raw_vwap) OVER through_today AS daily_vwap_20,
    last_value(regular_close) OVER before_today AS prev_regular_close,
    avg(regular_close) OVER before_today AS prev_daily_sma_20,
    avg(daily_total_volume) OVER before_today AS prev_daily_vol_ma_20,
    avg(daily_raw_vwap) OVER before_today AS prev_daily_vwap_20
FROM daily_summary
WINDOW by_date AS (PARTITION BY symbol ORDER BY trading_date),
    through_today AS (by_date ROWS 19 PRECEDING),
    before_today AS (by_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
