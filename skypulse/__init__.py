"""skypulse: keyed weather and air-quality analytics on Spark.

The package turns a live feed of city readings, the weather API responses behind it, a
historical weather table and the scored lake into reports, models and streaming jobs, all as
DataFrame transformations that Spark plans and distributes.

Sub-packages:
    sources    readers for the feed archive, topic stream, API responses, history and lake
    functions  column functions (time parsing, bands, zones, flags, display text)
    operators  DataFrame -> DataFrame building blocks (ordered windows, reports, models)
    plans      whole jobs by name, each taking (spark, data_dir)
    streaming  Structured Streaming jobs, sinks and restarts
"""

from pyspark import cloudpickle as _cloudpickle

import skypulse as _self

# Python workers receive the package's functions by value, so executors need not have it installed.
_cloudpickle.register_pickle_by_value(_self)

__version__ = "0.1.0"
