"""Metrics derived from loan records: amount owed, term, risk bands and refinancing history."""
