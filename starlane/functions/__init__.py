"""Column expressions: parsing, calendar parts, place keys and distances.

Every function returns a ``pyspark.sql.Column`` built from Spark's own
functions, so the work stays inside the JVM and whole-stage code generation.
"""
