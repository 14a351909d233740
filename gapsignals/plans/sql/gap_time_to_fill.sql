-- uses: gold_gap_signals
SELECT g.symbol, g.trading_date, gap_value, prev_regular_close, min(bar_time) AS fill_time,
    (min(b.trading_date) - g.trading_date)::INT AS days_to_fill
FROM gold_gap_signals g
LEFT JOIN bars b ON b.symbol = g.symbol AND b.trading_date >= g.trading_date
    AND clock BETWEEN '09:30' AND '16:00'
    AND IF(gap_value > 0, low_price <= prev_regular_close, high_price >= prev_regular_close)
WHERE gap_value <> 0
GROUP BY g.symbol, g.trading_date, gap_value, prev_regular_close
