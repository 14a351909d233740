-- uses: gold_gap_signals
SELECT rule_id, count(symbol) AS matched_days, count(DISTINCT symbol) AS symbol_count,
    count(*) FILTER (gap_filled_flag = 1) AS filled_days,
    filled_days / nullif(matched_days, 0) AS fill_rate, max(trading_date) AS last_match
FROM gap_rules
LEFT JOIN (gold_gap_signals JOIN daily_summary USING (symbol, trading_date))
    ON gap_percentage BETWEEN coalesce(min_gap_pct, '-inf') AND coalesce(max_gap_pct, 'inf')
    AND is_above_ma_20 >= coalesce(needs_above_ma::INT, 0)
    AND (min_volume_ratio IS NULL OR daily_total_volume > min_volume_ratio * prev_daily_vol_ma_20)
GROUP BY rule_id
