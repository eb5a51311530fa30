"""skein: Spark jobs over user activity logs, junk-mail archives and stored catalog pages.

Layout:

* ``skein.sources``   readers and writers for the raw inputs (Parquet, Avro, message files, pages)
* ``skein.functions`` column-level helpers: event-time parsing, mail header decoding, HTML extraction
* ``skein.operators`` DataFrame -> DataFrame transformations (the analytical building blocks)
* ``skein.plans``     whole jobs taking ``(spark, tables_dir)``: load, transform, write, return a DataFrame
* ``skein.streaming`` Structured Streaming versions of the ingest and aggregate jobs
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's functions to Python workers by value, so UDFs run on executors that do
# not have the package installed or on the path.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
