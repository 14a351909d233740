-- uses: bars, session_slots
WITH lifetimes AS (
    SELECT symbol, min(trading_date) AS born, max(trading_date) AS ended FROM bars GROUP BY symbol
), marked AS (
    SELECT l.symbol, s.trading_date, b.close_price,
        count(b.close_price) OVER (PARTITION BY l.symbol, s.trading_date ORDER BY slot) AS stretch
    FROM lifetimes l
    JOIN session_slots s ON s.trading_date BETWEEN born AND ended
    LEFT JOIN bars b ON b.symbol = l.symbol AND b.bar_time = s.slot_time
), stretches AS (
    SELECT symbol, trading_date, count(*) AS slots, count(close_price) AS covered
    FROM marked
    GROUP BY symbol, trading_date, stretch
)
SELECT symbol, trading_date, sum(slots)::INT AS expected_bars, sum(covered)::INT AS covered_bars,
    covered_bars / expected_bars AS coverage, max(slots - covered)::INT AS longest_hole
FROM stretches
GROUP BY symbol, trading_date
