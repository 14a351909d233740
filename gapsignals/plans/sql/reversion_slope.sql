-- uses: gold_gap_signals
WITH points AS (
    SELECT symbol, gap_percentage AS x,
        (regular_close - g.pre_market_open) / prev_regular_close * 100 AS y
    FROM gold_gap_signals g JOIN daily_summary USING (symbol, trading_date)
    WHERE abs(gap_percentage) <= 10 AND g.pre_market_open > 0 AND regular_close > 0
), lines AS (
    SELECT symbol, covar_pop(x, y) / var_pop(x) AS slope, avg(y) - slope * avg(x) AS intercept,
        IF(count(DISTINCT y) > 1, corr(x, y) ^ 2, NULL) AS r_squared
    FROM points
    GROUP BY symbol
    HAVING count(*) >= 3 AND count(DISTINCT x) > 1
)
SELECT * FROM (SELECT symbol, count(*) AS day_count FROM points GROUP BY symbol)
LEFT JOIN lines USING (symbol)
