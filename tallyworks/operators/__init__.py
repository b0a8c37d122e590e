"""Domain-agnostic DataFrame operators.

Row-level processing runs in Spark and tolerates heavily skewed groups. Models are fitted from sums aggregated in
Spark, never from raw rows. Column names are expected to be plain SQL identifiers.
"""
