-- Each vendor file with its lines and the normalized names of its header.
SELECT file_id, symbol, fetched_at,
    string_split(replace(csv_text, chr(13) || chr(10), chr(10)), chr(10)) AS lines,
    IF(csv_text <> '', string_split(replace(upper(lines[1]), ' ', '_'), ','), []) AS names
FROM feed_files
