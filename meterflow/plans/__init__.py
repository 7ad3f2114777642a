"""Ready-to-run jobs over a folder of captured topics.

Each job is a function ``(spark, folder) -> DataFrame`` that reads the
captured topic data sets it needs from ``folder`` (see
``meterflow.sources.tables``) and returns the job's result.
"""
