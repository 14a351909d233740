-- uses: gap_fill_results
SELECT symbol, sum(gaps)::BIGINT AS gap_count, sum(reverted)::BIGINT AS reverted_count,
    reverted_count / gap_count AS reversion_rate,
    reverted_count * 10 >= gap_count * 7 AS is_consistent,
    count(*)::INT AS month_count,
    (count(*) FILTER (reverted * 10 >= gaps * 7))::INT AS consistent_months
FROM (
    SELECT symbol, count(*) AS gaps, count(*) FILTER (pct_of_gap_filled > 0) AS reverted
    FROM gap_fill_results
    GROUP BY symbol, date_trunc('month', gap_time)
)
GROUP BY symbol
