"""Promotion incrementality measurement on Apache Spark."""
