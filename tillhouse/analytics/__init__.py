"""Sales, product and customer reports. Each takes a SparkSession and a lake or bronze folder."""
