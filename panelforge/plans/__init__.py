"""End-to-end jobs: each takes a SparkSession and an input-table folder and returns a DataFrame."""
