SELECT * EXCLUDE (as_of) FROM paid_by_date
