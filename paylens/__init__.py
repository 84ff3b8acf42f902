"""paylens: Spark-native taxi payment analytics.

Takes a raw trip table to an evaluated payment classifier: rule-based cleaning with
row-count audits, profiling and distribution summaries, leakage-safe target encoding,
statistical tests and effect sizes, regression-based feature screening, exact
stratified sampling, model training and tuning, metrics over scored runs, and audits of
the JSON stage records that runs write.

Every operator is a function from DataFrames (plus column names and parameters) to a
DataFrame, built from Spark SQL expressions so that Catalyst plans it and the work
scales with the cluster. Anything learned from training rows is a persistable
``pyspark.ml`` stage.
"""

__version__ = "0.1.0"
