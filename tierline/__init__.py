"""tierline: layered (Bronze, Silver, Gold) data-quality and reporting jobs on Spark.

Operators are pure ``DataFrame -> DataFrame`` functions that take column names and
rules as arguments; only ``sources``, ``plans`` and ``streaming`` touch storage.
"""

__version__ = "0.1.0"
