-- uses: daily_summary
WITH notices AS (
    SELECT * FROM corporate_actions
    QUALIFY row_number() OVER (
        PARTITION BY symbol, ex_date ORDER BY published_at DESC, action_id DESC) = 1
), factors AS (
    SELECT d.symbol, trading_date, regular_close, coalesce(product(split_ratio), 1) AS split_factor
    FROM daily_summary d
    LEFT JOIN notices n ON n.symbol = d.symbol AND ex_date > trading_date AND split_ratio > 0
    GROUP BY ALL
)
SELECT *, regular_close / split_factor AS adjusted_close,
    avg(adjusted_close) OVER (PARTITION BY symbol ORDER BY trading_date ROWS 19 PRECEDING)
        AS adjusted_sma_20
FROM factors
