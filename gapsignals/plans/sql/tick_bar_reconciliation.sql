-- uses: bars, trades
SELECT symbol, trading_date, count(trade_id) AS trade_count,
    count(DISTINCT bar_time) FILTER (trade_id IS NOT NULL AND load_time IS NOT NULL)
        AS matched_intervals,
    count(DISTINCT bar_time) FILTER (load_time IS NULL) AS tick_only_intervals,
    count(*) FILTER (trade_id IS NULL) AS vendor_only_bars,
    count(*) FILTER (price > 1.001 * high_price OR price < 0.999 * low_price) AS out_of_range_trades
FROM trades FULL JOIN bars USING (symbol, trading_date, bar_time)
GROUP BY ALL
HAVING trade_count > 0
