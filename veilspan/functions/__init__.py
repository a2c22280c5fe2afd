"""Row-level expressions composed from Spark's built-in functions.

Each helper takes and returns Spark SQL strings, for use in ``selectExpr``, ``where`` or ``expr``.
A string reaches the JVM in one call, whereas a ``Column`` tree needs several calls per operator.
This matters for streaming queries, which replan every micro-batch. Only column names, numbers and
hex digits are interpolated into the SQL, never values from the data.
"""
