-- uses: bars
SELECT symbol, trading_date, count(*) AS bar_count,
    first(open_price ORDER BY bar_time) FILTER (clock >= '04:00') AS pre_market_open,
    last(close_price ORDER BY bar_time) FILTER (clock <= '16:00') AS regular_close,
    sum(volume)::BIGINT AS daily_total_volume,
    sum(close_price * volume) / nullif(daily_total_volume, 0) AS daily_raw_vwap,
    max(high_price) FILTER (clock BETWEEN '09:30' AND '16:00') AS rth_high,
    min(low_price) FILTER (clock BETWEEN '09:30' AND '16:00') AS rth_low
FROM bars
GROUP BY symbol, trading_date
