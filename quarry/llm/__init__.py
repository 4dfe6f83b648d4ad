"""Operators for preparing language-model training text, and their ready-made jobs.

Each module holds one operator (a function of DataFrames) followed by the job
that runs it over the stored tables.  Nothing outside this package imports it.
"""
