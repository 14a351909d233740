-- uses: file_lines
SELECT file_id, symbol,
    coalesce(array_to_string([n FOR n IN expected IF n NOT IN names], ','), '') AS missing_columns,
    coalesce(array_to_string([n FOR n IN names IF n NOT IN expected], ','), '') AS extra_columns,
    good_lines, bad_lines,
    CASE
        WHEN good_lines = 0 AND bad_lines = 0 THEN 'EMPTY'
        WHEN good_lines = 0 THEN 'REJECTED'
        WHEN bad_lines > 0 THEN 'DAMAGED'
        ELSE 'OK'
    END AS status
FROM (
    SELECT *, ['DATETIME', 'OPEN', 'HIGH', 'LOW', 'CLOSE', 'VOLUME'] AS expected,
        (SELECT count(*) FROM file_lines WHERE file_id = h.file_id AND is_good) AS good_lines,
        (SELECT count(*) FROM file_lines WHERE file_id = h.file_id AND NOT is_good) AS bad_lines
    FROM file_headers h
)
