-- uses: signal_days
WITH positions AS (
    SELECT symbol, trading_date, signal, pre_market_open AS entry, prev_regular_close AS previous,
        unnest(['FULL', 'HALF', 'TIME']) AS exit_rule
    FROM signal_days
    WHERE pre_market_open > 0 AND prev_regular_close > 0
), entries AS (
    SELECT symbol, trading_date, min(bar_time) AS entered FROM bars WHERE clock >= '04:00' GROUP BY ALL
), usable AS (
    SELECT *,
        CASE exit_rule WHEN 'FULL' THEN previous WHEN 'HALF' THEN (entry + previous) / 2 END AS target,
        coalesce(IF(signal = 'SHORT', low_price <= target, high_price >= target), false) AS target_hit
    FROM positions JOIN entries USING (symbol, trading_date) JOIN bars USING (symbol, trading_date)
    WHERE is_priced AND bar_time > entered AND clock <= '16:00'
        AND (exit_rule <> 'TIME' OR bar_time <= entered + INTERVAL 1 HOUR)
)
SELECT symbol, trading_date, exit_rule, signal, bar_time AS exit_time,
    IF(target_hit, target, close_price) AS exit_price, target_hit,
    IF(signal = 'SHORT', -1, 1) * (exit_price - entry) / entry * 100 AS return_pct
FROM usable
QUALIFY row_number() OVER (
    PARTITION BY symbol, trading_date, exit_rule
    ORDER BY IF(target_hit, bar_time, NULL) NULLS LAST, bar_time DESC) = 1
