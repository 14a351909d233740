-- uses: signal_days
SELECT coalesce(side, 'ALL') AS signal, coalesce(trend, 'ALL') AS daily_trend,
    coalesce(place, 'ALL') AS ma_position, count(*) AS gap_count,
    count(*) FILTER (gap_filled_flag = 1) AS filled_count, filled_count / gap_count AS fill_rate,
    avg(abs(gap_percentage)) AS mean_abs_gap_pct
FROM (
    SELECT *, signal AS side, daily_trend AS trend, IF(is_above_ma_20 = 1, 'ABOVE', 'NOT_ABOVE') AS place
    FROM signal_days
)
GROUP BY CUBE (side, trend, place)
HAVING count(*) > 0
