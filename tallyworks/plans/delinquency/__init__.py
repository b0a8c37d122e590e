"""Point-in-time delinquency snapshots of active loans, the jobs that write them, and portfolio summaries."""
