-- uses: resample_ticks
SELECT * EXCLUDE (trade_count, vwap), bar_time AS load_time FROM resample_ticks
