"""logframe: log analytics as composable Spark DataFrame jobs.

Raw ``[timestamp] level: message`` lines become a typed table; reports,
word frequencies, key phrases and operational analytics are lazy DataFrame
functions built from Spark built-ins, so the same code runs on a laptop or a
cluster.
"""

__version__ = "0.1.0"
