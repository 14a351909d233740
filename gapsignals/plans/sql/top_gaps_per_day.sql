-- uses: signal_days
SELECT trading_date, signal,
    (row_number() OVER (PARTITION BY trading_date, signal ORDER BY abs(gap_percentage) DESC, symbol))::INT
        AS gap_rank,
    symbol, gap_percentage, gap_filled_flag
FROM signal_days
WHERE pre_market_open > 0 AND prev_regular_close > 0
QUALIFY gap_rank <= 10
