"""quarry: composable Spark DataFrame operators for sales, log, text, market,
flight, rating, graph, statistics and machine-learning jobs.

Operators are plain functions from DataFrames (and parameters) to DataFrames,
so they chain with ``df.transform`` and leave planning to Catalyst.  Query
plans in :mod:`quarry.plans` bind the operators to named input tables.
"""

__version__ = "0.1.0"
