"""donorlens: donor scoring, campaign evaluation and lifetime value on Spark.

Every public function takes and returns Spark DataFrames (or a small
driver-side result such as fitted coefficients), so the work runs on the
cluster and grows with the tables.
"""

__version__ = "0.1.0"
