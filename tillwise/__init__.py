"""Retail sales warehousing, reporting and RFM customer segmentation on Apache Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations and ``sources`` the readers and
writers. ``plans`` and ``streaming`` compose them into jobs that take a Spark session and a data location.
"""

__version__ = "0.1.0"
