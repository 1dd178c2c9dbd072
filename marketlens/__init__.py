"""marketlens: market, social and on-chain analytics as Spark jobs.

Every job is a function of DataFrames that returns a DataFrame, built from
Spark SQL expressions, windows, joins and aggregations so that Catalyst can
prune columns, push filters into the Parquet scans and plan the shuffles.
Python runs inside tasks only where a recurrence or a small numerical solve
has no SQL form (RSI/MACD seeds, least-squares fits, k-means partitions,
caller-supplied text models).
"""

import sys

from pyspark import cloudpickle

# Functions of this package that run inside tasks (grouped pandas passes,
# pandas UDFs) are shipped with the task, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
