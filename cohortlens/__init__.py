"""cohortlens: segment tabular student records with Spark.

The library encodes category columns, derives a wellbeing index and a
background index, fits and stores k-means models, labels new records with
stored models, cross-tabulates the segments and builds the neighbour graph
and principal-axis start of a two-dimensional map.  Every step is a
DataFrame or MLlib operation, so the work is partitioned and shuffled by
Spark; only model parameters (a few centroids, bounds and scaler
statistics) ever reach the driver.
"""

__version__ = "0.1.0"
