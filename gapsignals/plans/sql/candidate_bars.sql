-- The bars that gap up 1 to 10 percent and close above the 20-day mean, unrounded.
-- uses: bar_steps, daily_moving_averages
SELECT *, (open_price - previous) / nullif(previous, 0) * 100 AS gap_pct
FROM bar_steps JOIN daily_moving_averages USING (symbol, trading_date)
WHERE gap_pct BETWEEN 1 AND 10 AND close_price > prev_daily_sma_20
