SELECT * FROM industry_daily_counts
