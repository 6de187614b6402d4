"""salesfold: sales-order analytics on Spark.

The package keeps a sales-order store (clients, product catalogue, order headers
and order lines) as Parquet tables, merges a raw JSON change feed into it, and
computes the sales reports a commercial team asks for (ABC classes, average
check, new and inactive customers, sales summaries and samples).  Every
operation is a function from DataFrames to DataFrames built from Spark's
built-in operators, so Catalyst plans and distributes the work.
"""

__version__ = "0.1.0"
