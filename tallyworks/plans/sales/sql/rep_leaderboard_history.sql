SELECT * EXCLUDE (current) FROM leaderboards_by_date WHERE NOT current
