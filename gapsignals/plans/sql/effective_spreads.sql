-- uses: trades, valid_quotes
SELECT t.symbol, trading_date,
    CASE WHEN clock < '09:30' THEN 'PRE' WHEN clock > '16:00' THEN 'POST' ELSE 'REGULAR' END AS day_phase,
    count(*) AS trade_count, count(bid) AS matched_trades,
    count(*) FILTER (price NOT BETWEEN bid AND ask) AS outside_trades,
    weighted_avg(200 * (ask - bid) / (bid + ask), shares) AS quoted_spread_pct,
    weighted_avg(200 * abs(2 * price - (bid + ask)) / (bid + ask), shares) AS effective_spread_pct
FROM trades t ASOF LEFT JOIN valid_quotes q
    ON t.symbol = q.symbol AND trading_date = quote_date AND trade_time >= quote_time
GROUP BY t.symbol, trading_date, day_phase
