-- uses: costed_positions
WITH positions AS (
    SELECT *, before_borrowing - borrow AS net FROM costed_positions
), curve AS (
    SELECT exit_rule, signal, trading_date,
        sum(avg(net)) OVER (PARTITION BY exit_rule, signal ORDER BY trading_date) AS equity
    FROM positions
    WHERE net IS NOT NULL
    GROUP BY exit_rule, signal, trading_date
), drawdowns AS (
    SELECT exit_rule, signal, max(greatest(peak.equity, 0) - trough.equity) AS drawdown
    FROM curve peak JOIN curve trough USING (exit_rule, signal)
    WHERE peak.trading_date <= trough.trading_date
    GROUP BY exit_rule, signal
)
SELECT exit_rule, signal, count(*) AS signal_count, count(*) - count(net) AS unpriced_count,
    avg(gross) FILTER (net IS NOT NULL) AS mean_gross_pct,
    avg(spread) FILTER (net IS NOT NULL) AS mean_spread_pct,
    avg(borrow) FILTER (net IS NOT NULL) AS mean_borrow_pct,
    avg((net > 0)::INT) AS win_rate, avg(net) AS mean_return_pct, median(net) AS median_return_pct,
    stddev_samp(net) AS stddev_return_pct,
    sum(IF(net > 0, net, 0)) / -sum(net) FILTER (net < 0) AS profit_factor,
    drawdown AS max_drawdown
FROM positions LEFT JOIN drawdowns USING (exit_rule, signal)
GROUP BY exit_rule, signal, drawdown
