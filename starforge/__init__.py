"""starforge: a sales star-schema warehouse built as Spark DataFrame jobs.

The package lands raw inputs (files, JDBC tables, per-key HTTP lookups,
remote Parquet downloads), promotes them to modelled dimensions, generates a
calendar dimension and builds a sales fact whose dates are replaced by
calendar keys. Every step is a plain function from DataFrames to DataFrames,
so Catalyst sees one declarative plan per job.

Layout:
    sources/    readers: files, JDBC, keyed HTTP lookups, remote Parquet
    sinks/      writers: files and JDBC with explicit save modes
    functions/  column expressions: date parts, text decoding, cell parsing
    operators/  reusable relational building blocks: calendar, keys, checks
    plans/      table-level jobs: fact, reports, warehouse, landings, refreshes,
                incremental loads, upserts, export validation
    streaming/  Structured Streaming versions of the fact and daily totals
    jobs        one entry point per job, taking (spark, input_folder)
    catalog     where each raw input table lives in an input folder
    storage     the shared folder jobs write under, and lineage cuts
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions shipped to executors (pandas UDFs, mapInPandas bodies) are
# pickled by value, so Python workers need not find this package on their path.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
