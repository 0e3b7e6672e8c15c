"""Column expressions shared by the operators. They use only Spark's built-in functions.

Every step of building a column is a call into the JVM, so functions that build large expressions are cached.
"""
