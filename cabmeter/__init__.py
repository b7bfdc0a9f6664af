"""Trip analytics on Spark.

Cleans raw street-hail trip feeds into one typed trip table, labels trips with their
pickup and dropoff zones, and answers questions about demand, fares, passengers and
durations. Every analysis is a function from DataFrames to a DataFrame built from
Spark's own expressions, so Catalyst plans it and the work runs on the executors.
"""

__version__ = "0.1.0"
