-- uses: gold_gap_signals
WITH gains AS (
    SELECT symbol, date_trunc('month', trading_date)::DATE AS month_start, gap_percentage,
        round((regular_close - g.pre_market_open) / g.pre_market_open * 10000)::BIGINT
            * IF(gap_value > 0, -1, 1) AS gain,
        unnest([0.5, 1.0, 2.0, 5.0]::DECIMAL(3, 1)[]) AS threshold_pct
    FROM gold_gap_signals g JOIN daily_summary USING (symbol, trading_date)
    WHERE g.pre_market_open > 0 AND prev_regular_close > 0 AND regular_close > 0
), months AS (
    SELECT symbol, month_start, threshold_pct,
        count(*) FILTER (abs(gap_percentage) > threshold_pct) AS signal_count,
        sum(IF(abs(gap_percentage) > threshold_pct, gain, 0))::BIGINT AS gain_bp
    FROM gains
    GROUP BY symbol, month_start, threshold_pct
)
SELECT symbol, m.month_start, threshold_pct, sum(past.gain_bp)::BIGINT AS past_gain_bp,
    m.signal_count, m.gain_bp
FROM months m JOIN months past USING (symbol, threshold_pct)
WHERE past.month_start < m.month_start
GROUP BY symbol, m.month_start, threshold_pct, m.signal_count, m.gain_bp
QUALIFY row_number() OVER (
    PARTITION BY symbol, m.month_start ORDER BY past_gain_bp DESC, threshold_pct DESC) = 1
