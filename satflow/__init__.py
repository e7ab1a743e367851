"""satflow: ledger analytics on Spark.

Turns raw block, transaction, input and output dumps of a cryptocurrency
ledger into dollar-valued transactions, clusters each year's spending with
one-dimensional k-means, reports on the market by spending class, and merges
addresses into users to study the payment graph and its communities.

Every operator is a function from DataFrames to a DataFrame; the jobs in
``satflow.plans`` add the reading and writing around them.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
