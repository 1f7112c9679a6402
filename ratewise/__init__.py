"""ratewise: motor-insurance renewal features and scoring on Spark.

The library turns raw policy-coverage lines and claim lines into per-policy
feature tables, entity statistics (channel, area, zip, vehicle model),
encodings, clusters and principal components, out-of-fold target statistics,
and a two-part renewal-premium model. Every step is a DataFrame, Spark SQL or
Spark ML job, so the work partitions and shuffles across a cluster.
"""

__version__ = "0.1.0"
