"""End-to-end jobs. Each job takes a SparkSession and the folder of raw feeds."""
