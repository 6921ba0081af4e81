"""``pyspark.ml`` stages that are fitted on training data and can transform any other DataFrame."""
