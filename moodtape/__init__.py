"""Analyze forum sentiment against market prices across all coins with Apache Spark."""
