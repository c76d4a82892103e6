"""End-to-end jobs composed from the operators; each takes a SparkSession and an input folder."""
