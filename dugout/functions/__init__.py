"""Column expression helpers. Each takes and returns Spark SQL strings, for ``selectExpr``, ``where`` and ``expr``."""
