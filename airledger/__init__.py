"""airledger: flight-records warehouse, live flight feed and taxi-trip cleaning on Spark.

Every job is a function from DataFrames to DataFrames built with the DataFrame API, so
Catalyst plans, prunes and pushes filters down; input and output locations are arguments.
"""

__version__ = "0.1.0"
