"""Entry points for all jobs and reports, each taking a Spark session and a data directory.

They pass the input tables from :mod:`wickwork.sources.dataset` to the library and return the
result. Jobs that write output use a new directory under ``spark.checkpoint.dir`` and leave the
data directory unchanged; to run them against persistent storage, use :mod:`wickwork.cli`.
"""
