"""Spark SQL expression builders.

Each builder takes and returns SQL strings for use with ``expr`` or ``selectExpr``. Expressions derived
from a schema have thousands of nodes, and a string needs one Py4J call instead of one per node.
Only built-in functions are used, so rows never leave the JVM. A builder may repeat its arguments in
the generated SQL, so pass column names rather than expensive expressions.
"""
