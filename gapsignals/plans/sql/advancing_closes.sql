-- uses: advancing_bars_over_rows_with_close
SELECT * FROM advancing_bars_over_rows_with_close
