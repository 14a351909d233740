-- uses: candidate_bars
SELECT symbol, bar_time, gap_pct,
    coalesce(volume > 1.2 * prev_daily_vol_ma_20, false) AS high_volume,
    timezone('UTC', bar_time)::DATE >= last_date - 1 AS is_recent,
    coalesce((high_price - low_price) / nullif(prev_daily_sma_20, 0) < 0.05, false) AS low_volatility,
    clock = '04:00' AS at_open,
    high_volume::INT + is_recent::INT + low_volatility::INT + at_open::INT AS filters_passed
FROM (
    SELECT *, (SELECT timezone('UTC', max(bar_time))::DATE FROM bronze_bars) AS last_date
    FROM candidate_bars
)
