"""Subscriber-lifecycle analytics for a mobile operator, on Apache Spark.

``plans`` and ``streaming`` contain the jobs. They are composed from ``functions`` (column expressions),
``operators`` (DataFrame transformations), ``ml`` (model fitting) and ``sources`` (reading and writing).
"""

__version__ = "0.1.0"
