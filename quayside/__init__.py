"""quayside: port-call analytics as Spark DataFrame jobs.

The package turns raw vessel-movement feeds into reconciled port calls, derives delay
features, forecasts arrival delays with walk-forward models, rates how reliable each
origin port is, plans berth queues per day and compares planners by the waiting they
cause.  Every operator takes and returns DataFrames; nothing gathers a table on the
Spark driver.

Layout:
    sources/    readers and writers (tables, XML feed archives, stored vessel pages)
    functions/  column expressions (time parsing, rounding, labels, geodesy)
    operators/  DataFrame -> DataFrame building blocks (joins, quantiles, windows, models)
    plans/      the named jobs, each a function of (spark, data folder)
    streaming/  incremental de-duplication of feed records
"""

__version__ = "0.1.0"
