"""Column expressions: JSON bodies, route parsing, ids, times and rendering.

Everything here builds built-in Spark expressions, so it runs inside
whole-stage code generation with no Python on the executors.
"""
