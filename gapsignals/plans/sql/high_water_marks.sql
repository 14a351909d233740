SELECT symbol, max(bar_time) AS high_water_mark FROM bronze_bars GROUP BY symbol
