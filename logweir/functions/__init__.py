"""Builders for row-level Spark SQL expressions.

Each function takes and returns SQL expression strings, for use with `selectExpr`, `where` and
`F.expr`. The decoders are expression trees with thousands of nodes. A string reaches the JVM in one
call, whereas `Column` objects would need one call per node. Strings from user input or data are
never interpolated here; they enter the query plan through `F.lit`.
"""
