"""Operators that turn raw text corpora into language-model training data.

Each module holds one operator with a general interface: a function of
DataFrames. ``queries`` holds the reports ``fn(spark, data_dir)`` over a folder
of Parquet tables. Nothing outside this package imports it.
"""
