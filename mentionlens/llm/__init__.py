"""Operators that prepare a text corpus for language-model training.

Each module holds one operator and a ``run_<name>(spark, data_dir)`` job that
applies it to the landed Parquet tables.  Nothing else in the library imports
this package.
"""
