SELECT * FROM snapshots_by_date
