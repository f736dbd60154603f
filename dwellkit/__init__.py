"""dwellkit: web-activity analytics on Spark.

Turns browser events and signals into privacy-scrubbed, categorized events,
computes per-user daily and weekly behaviour metrics, validates and prepares
the feature table, and trains, evaluates and applies a well-being risk
classifier.  Every job is a DataFrame plan: the heavy work runs on the
executors, and only small reports reach the Spark driver.
"""

__version__ = "0.1.0"
