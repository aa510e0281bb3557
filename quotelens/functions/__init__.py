"""Helpers for building Spark SQL expressions.

Formulas are written as SQL strings so they resemble the ones buyers know. These helpers take and
return SQL strings; ``frames.with_derived_columns`` and ``frames.aggregate`` apply them to DataFrames.
"""
