"""Transformations that take DataFrames and return DataFrames.

Most are lazy. A few eagerly run a small job to measure data size or materialise a result that they read twice.
"""
