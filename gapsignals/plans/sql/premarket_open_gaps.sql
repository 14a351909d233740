-- uses: bar_gaps
SELECT * FROM bar_gaps WHERE ny_time::TIME = '04:00'
