-- uses: gold_gap_signals
SELECT symbol, trading_date, gap_percentage,
    sum(close_price * volume) FILTER (volume > 0 AND clock < '09:30')
        / sum(volume) FILTER (volume > 0 AND clock < '09:30') AS premarket_vwap,
    sum(close_price * volume) FILTER (volume > 0 AND clock >= '09:30')
        / sum(volume) FILTER (volume > 0 AND clock >= '09:30') AS opening_vwap,
    first(open_price ORDER BY bar_time) FILTER (clock >= '09:30') AS start_price,
    last(close_price ORDER BY bar_time) AS end_price,
    (end_price - start_price) / start_price * 100 AS move_pct,
    (pre_market_open - end_price) / gap_value * 100 AS reverted_pct,
    bool_or(IF(gap_value > 0, low_price <= prev_regular_close, high_price >= prev_regular_close))
        FILTER (clock >= '09:30') AS touched
FROM gold_gap_signals JOIN bars USING (symbol, trading_date)
WHERE gap_percentage <> 0 AND is_priced AND clock >= '04:00' AND clock < '10:00'
GROUP BY symbol, trading_date, gap_percentage, pre_market_open, gap_value
HAVING max(clock) >= '09:30'
