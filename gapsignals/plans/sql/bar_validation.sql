-- uses: bars
SELECT *
FROM (
    SELECT symbol, bar_time, unnest([
        IF(open_price + high_price + low_price + close_price + volume IS NULL, 'MISSING_VALUE', NULL),
        IF(open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0,
            'NON_POSITIVE_PRICE', NULL),
        IF(volume < 0, 'NEGATIVE_VOLUME', NULL),
        IF(high_price < low_price OR high_price < open_price OR high_price < close_price
            OR low_price > open_price OR low_price > close_price, 'BAD_RANGE', NULL),
        IF(bar_time <> time_bucket(INTERVAL 5 MINUTE, bar_time), 'OFF_GRID', NULL)
    ]) AS broken_rule, load_time
    FROM bars
)
WHERE broken_rule IS NOT NULL
