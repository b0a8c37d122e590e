SELECT * EXCLUDE (date, current) FROM scorecards_by_date WHERE current
