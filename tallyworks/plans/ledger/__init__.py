"""The bank and adjustment ledgers: amounts paid, statements, payment statistics and data quality."""
