"""crowdlens: crowd yes/no judgment analytics on Spark.

People judge whether two data tables can be unioned; matching algorithms
score the same table pairs. The library turns the raw response log into
clean responses, crowd aggregates, leakage-safe leave-one-version-out
features, Spark ML predictions, classification metrics and report tables,
all as DataFrame jobs.

Layout:

* ``sources``   -- reading, validating, de-duplicating and merging tables.
* ``functions`` -- column expressions (label mapping, guarded arithmetic,
  metric formulas) and distributed quantiles.
* ``operators`` -- question, rater, fold, metric, kNN and learner operators.
* ``plans``     -- ablation setups, experiment scenarios, reports and the
  named jobs that run over a folder of tables.
* ``streaming`` -- Structured Streaming jobs over the response feed.
"""

__version__ = "0.1.0"
