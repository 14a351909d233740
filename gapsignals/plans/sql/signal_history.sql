-- uses: signal_days
SELECT * EXCLUDE (wins),
    (count(*) FILTER (NOT won) OVER (PARTITION BY symbol, wins ORDER BY trading_date))::INT
        AS losing_streak
FROM (
    SELECT symbol, trading_date, gap_percentage, signal, gap_filled_flag = 1 AS won,
        (row_number() OVER by_date)::INT AS signal_number,
        avg(gap_filled_flag) OVER (by_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
            AS trailing_win_rate,
        sum(gap_filled_flag) OVER by_date AS wins
    FROM signal_days
    WINDOW by_date AS (PARTITION BY symbol ORDER BY trading_date)
)
