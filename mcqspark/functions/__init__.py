"""Column-level building blocks shared by the operators.

Everything here returns a ``Column`` built from Spark's native expressions, so it stays inside
whole-stage code generation and never crosses into Python.
"""
