"""plantline: factory output and quality analytics on Apache Spark.

Loads plant production and delivery exports, cleans and deduplicates them,
and computes yield, defect-rate and statistical process control (SPC)
results as Spark DataFrames, in batch or as Structured Streaming jobs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
