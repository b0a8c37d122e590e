"""Row-level expressions: calendars, bands, exact arithmetic, text cleaning and tail probabilities.

Each helper takes column names or Spark SQL expressions and returns a Spark SQL expression for use in `selectExpr`,
`where` or `expr`. A SQL string reaches the JVM in one call, whereas the equivalent `Column` expression needs several
calls per operator, which adds up to seconds for a wide report.
"""
