"""carelens: provider-risk analytics on Spark.

Lands yearly provider deliveries, ZIP income, a ZIP-to-county crosswalk and
daily air readings; builds the provider-year panel enriched with area income
and air quality; profiles and cleans it; segments providers with k-means and
trains, evaluates and explains risk-tier classifiers with ``pyspark.ml``.

Subpackages:
  functions  column expressions (ZIP normalisation, keyed hashing, missing tests)
  sources    declared schemas, table and CSV readers, landing jobs
  operators  DataFrame-to-DataFrame building blocks (dedupe, enrichment,
             profiling, tiers, features, k-means, evaluation)
  plans      the named jobs, each a function of (spark, data_dir)
  streaming  Structured Streaming versions of the landing and rollup jobs
"""

__version__ = "0.1.0"
