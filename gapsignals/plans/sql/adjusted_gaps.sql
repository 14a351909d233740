-- uses: gold_gap_signals
WITH RECURSIVE actions AS (
    SELECT symbol, ex_date, coalesce(dividend, 0) AS cash, IF(split_ratio > 0, split_ratio, 1) AS ratio
    FROM corporate_actions
    QUALIFY row_number() OVER (
        PARTITION BY symbol, ex_date ORDER BY published_at DESC, action_id DESC) = 1
), effective AS MATERIALIZED (
    SELECT a.*, trading_date,
        row_number() OVER (PARTITION BY a.symbol, trading_date ORDER BY ex_date) AS step
    FROM actions a ASOF JOIN daily_summary d ON a.symbol = d.symbol AND a.ex_date <= d.trading_date
), restated AS (
    SELECT symbol, trading_date, 0 AS step, prev_regular_close AS price FROM gold_gap_signals
    UNION ALL
    SELECT symbol, trading_date, r.step + 1, (price - cash) / ratio
    FROM restated r JOIN effective e USING (symbol, trading_date)
    WHERE e.step = r.step + 1
)
SELECT symbol, trading_date, gap_percentage, step AS action_count, price AS adjusted_prev_close,
    (pre_market_open - price) / nullif(price, 0) * 100 AS adjusted_gap_percentage,
    coalesce(abs(gap_percentage) > 1 AND abs(adjusted_gap_percentage) <= 1, false) AS false_signal
FROM gold_gap_signals JOIN restated USING (symbol, trading_date)
QUALIFY step = max(step) OVER (PARTITION BY symbol, trading_date)
