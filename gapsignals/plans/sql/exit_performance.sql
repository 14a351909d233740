-- uses: reversion_exits
WITH curve AS (
    SELECT exit_rule, signal, trading_date,
        sum(avg(return_pct)) OVER (PARTITION BY exit_rule, signal ORDER BY trading_date) AS equity
    FROM reversion_exits
    GROUP BY exit_rule, signal, trading_date
), drawdowns AS (
    SELECT exit_rule, signal, max(greatest(peak.equity, 0) - trough.equity) AS drawdown
    FROM curve peak JOIN curve trough USING (exit_rule, signal)
    WHERE peak.trading_date <= trough.trading_date
    GROUP BY exit_rule, signal
)
SELECT exit_rule, signal, count(*) AS signal_count, avg((return_pct > 0)::INT) AS win_rate,
    avg(return_pct) AS mean_return_pct, median(return_pct) AS median_return_pct,
    stddev_samp(return_pct) AS stddev_return_pct,
    sum(IF(return_pct > 0, return_pct, 0)) / -sum(return_pct) FILTER (return_pct < 0) AS profit_factor,
    drawdown AS max_drawdown
FROM reversion_exits JOIN drawdowns USING (exit_rule, signal)
GROUP BY exit_rule, signal, drawdown
