"""Streaming queries that incrementally update tables as input files arrive.

Ledger rows and applications can arrive months late and must still be counted, so no stream uses a watermark. Each
stream stores its checkpoint with its table and writes micro-batches by batch id, which makes restarts idempotent.
"""
