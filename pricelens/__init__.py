"""Repricing-effect analytics on Spark.

A retailer changes shelf prices; this package measures what each price change
did to sales quantity, revenue and profit. It cleans the raw sales register,
matches every sale to the price changes whose analysis window covers it,
removes weekly seasonality, and derives the tables an analyst works from:
the daily fact around each repricing, coefficient distributions and zero
shares, moving averages, before/after t-tests with verdicts, filtered lists
and cascading category facets.

Every operator is a function from DataFrames to a DataFrame, built only from
Spark's own relational operators, so the same code runs on a laptop sample or
a large cluster.
"""

__version__ = "0.1.0"
