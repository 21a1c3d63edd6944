"""Row-level SQL expression builders for registry data.

The builders take Spark SQL expression strings (usually a column name) and return SQL strings for
use in `selectExpr`, `where` or `functions.expr`. A model projects dozens of such columns. Strings
are sent to the JVM in one call, whereas building the equivalent tree of `Column` objects takes
seconds.
"""
