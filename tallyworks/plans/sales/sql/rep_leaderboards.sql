SELECT * EXCLUDE (date, current) FROM leaderboards_by_date WHERE current
