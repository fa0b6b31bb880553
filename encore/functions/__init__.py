"""Column expressions: the warehouse load rules, calendar parts and text keys.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""
