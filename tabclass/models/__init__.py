"""Train, compare, save and apply classifiers. Model fitting is built on `pyspark.ml`."""
