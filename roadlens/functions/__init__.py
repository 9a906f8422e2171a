"""Column expressions shared by the operators: text, dates and exact arithmetic.

All of them are built-in Spark expressions, so they stay inside whole-stage
generated code; none is a Python UDF.
"""
