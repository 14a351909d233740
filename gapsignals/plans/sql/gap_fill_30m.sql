-- uses: fill_results
SELECT * EXCLUDE (hold_minutes) FROM fill_results WHERE hold_minutes = 30
