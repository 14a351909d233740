-- uses: high_water_marks
WITH RECURSIVE fetches AS (
    SELECT symbol, fetched_at, count(DISTINCT row_id) AS received_rows,
        list(DISTINCT bar_time) AS times,
        row_number() OVER (PARTITION BY symbol ORDER BY fetched_at) AS turn
    FROM feed_bars
    GROUP BY symbol, fetched_at
), loads AS (
    SELECT symbol, 0::BIGINT AS turn, NULL::TIMESTAMPTZ AS mark_before,
        []::TIMESTAMPTZ[] AS appended, high_water_mark AS mark_after
    FROM (SELECT DISTINCT symbol FROM feed_bars) LEFT JOIN high_water_marks USING (symbol)
    UNION ALL
    SELECT *, greatest(mark_before, list_max(appended))
    FROM (
        SELECT f.symbol, f.turn, l.mark_after AS mark_before,
            [t FOR t IN times IF coalesce(t > l.mark_after, t >= fetched_at - INTERVAL 1440 HOUR)]
                AS appended
        FROM loads l JOIN fetches f ON f.symbol = l.symbol AND f.turn = l.turn + 1
    )
)
SELECT symbol, fetched_at, received_rows, mark_before, len(appended) AS appended_bars, mark_after
FROM loads JOIN fetches USING (symbol, turn)
