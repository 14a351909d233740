SELECT * FROM bronze_bars WHERE close_price IS NOT NULL
