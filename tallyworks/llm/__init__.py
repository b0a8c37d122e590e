"""Corpus preparation for language model training: archives, cleaning, deduplication, mixing and tokenization.

`queries` applies each operator to the tables in a data directory. Nothing else in the library depends on this package.
"""
