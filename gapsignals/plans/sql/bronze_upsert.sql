-- uses: bars, delivered_bars
SELECT d.* EXCLUDE (row_id, fetched_at),
    CASE
        WHEN b.load_time IS NULL THEN 'INSERTED'
        WHEN (d.open_price, d.high_price, d.low_price, d.close_price, d.volume) IS DISTINCT FROM
            (b.open_price, b.high_price, b.low_price, b.close_price, b.volume) THEN 'UPDATED'
        ELSE 'UNCHANGED'
    END AS change_kind
FROM delivered_bars d LEFT JOIN bars b USING (symbol, bar_time)
UNION ALL
SELECT symbol, bar_time, open_price, high_price, low_price, close_price, volume, 'UNCHANGED'
FROM bars ANTI JOIN delivered_bars USING (symbol, bar_time)
