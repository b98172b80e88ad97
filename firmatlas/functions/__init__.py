"""Row-level expressions that use only Spark built-in functions.

Each helper takes and returns Spark SQL strings for use in ``selectExpr``, ``where`` or ``F.expr``. A
staged table has hundreds of expression nodes; passing them as strings takes one JVM call per column
instead of several calls per node.
"""
