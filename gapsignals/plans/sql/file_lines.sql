-- The non-empty lines after each header, with their fields as text, and whether they are good.
-- uses: file_headers
WITH numbered AS (
    SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number
    FROM file_headers
), texts AS (
    SELECT *, string_split(line, ',') AS fields,
        fields[list_position(names, 'DATETIME')] AS stamp,
        [coalesce(fields[list_position(names, n)], '') FOR n IN ['OPEN', 'HIGH', 'LOW', 'CLOSE']]
            AS prices,
        coalesce(fields[list_position(names, 'VOLUME')], '') AS shares
    FROM numbered
    WHERE line_number > 1 AND line <> ''
)
SELECT *, coalesce(
    len(fields) = len(names)
    AND regexp_full_match(stamp, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d[+-]\d\d:[0-5]\d')
    AND stamp[-5:] <= '18:00'
    AND try_cast(stamp AS TIMESTAMPTZ) IS NOT NULL
    AND list_bool_and([
        p IN ('', 'NaN') OR (regexp_full_match(p, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND coalesce(isfinite(try_cast(p AS DOUBLE)), false))
        FOR p IN prices])
    AND (shares IN ('', 'NaN')
        OR regexp_full_match(shares, '[+-]?\d+') AND try_cast(shares AS BIGINT) IS NOT NULL),
    false) AS is_good
FROM texts
