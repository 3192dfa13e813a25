"""Column-expression building blocks: periods, scoring, text and JSON helpers.

Everything here returns a ``pyspark.sql.Column`` built from native functions,
so it runs inside whole-stage code generation on the executors.
"""
