"""Tabular data preparation and modelling on Apache Spark.

``functions`` provides column expressions, ``sources`` handles I/O, ``operators`` provides generic
DataFrame transformations, ``plans`` applies them to the campaign, listing and passenger tables,
and ``streaming`` applies them to streaming data.
"""

__version__ = "0.1.0"
