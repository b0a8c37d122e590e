"""Loan applications: the daily report, top industries, the funnel and the approval model."""
