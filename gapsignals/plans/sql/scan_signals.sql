-- uses: gold_gap_signals
SELECT symbol, trading_date, gap_value, gap_percentage,
    IF(abs(gap_percentage) > 1, IF(gap_value > 0, 'SHORT', 'LONG'), 'NO TRADE') AS signal,
    signal || coalesce(
        printf(
            IF(signal = 'NO TRADE', ': the opening gap of %s%% is too small',
                ': expect the opening gap of %s%% to fill'),
            try_cast(gap_percentage::VARCHAR AS DECIMAL(38, 2))::VARCHAR),
        ': the opening gap cannot be measured') AS message
FROM gold_gap_signals
QUALIFY trading_date = max(trading_date) OVER (PARTITION BY symbol)
