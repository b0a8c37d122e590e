"""Reports, jobs and analyses, with one package per subject area.

In each package, `queries` contains the entry points, which take a SparkSession and a data folder. The other modules
implement the logic as DataFrame transformations. `sql/` contains reference implementations in DuckDB SQL, written for
clarity rather than speed, and the tests check that both produce the same results.
"""
