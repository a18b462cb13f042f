"""Preparation of text and vector tables for training: extraction, cleaning, dedup, packing.

Every operator takes and returns DataFrames. The per-batch work in Python is NumPy over
Arrow buffers; partitioning, shuffles and joins are Spark's.
"""
