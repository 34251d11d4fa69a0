"""Row-level cleaning rules.

Each function takes Spark SQL expression strings, usually column names, and returns an expression string. Strings work
in both `DataFrame.selectExpr` and catalog view definitions, so tables and views share one set of rules.
Wrap a result in `pyspark.sql.functions.expr` to get a `Column`.
"""
