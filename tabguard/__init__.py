"""tabguard: checking, preparing and classifying tabular data on Spark.

Profiles tables, validates them against contracts, tracks drift from stored
baselines, prepares exact stratified and scaled train/test splits, trains and
evaluates MLlib classifiers, and scores requests in batch or as a stream.
"""

__version__ = "0.1.0"
