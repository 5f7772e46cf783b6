"""Batch jobs. Each takes a SparkSession and paths, writes its output and returns a report."""
