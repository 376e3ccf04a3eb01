"""Predefined queries, each a function of ``(spark, data_dir)`` over a directory of landed tables.

They call the operators and jobs with the dates in :mod:`moodtape.plans.settings`. Any output is written to a
temporary directory that lasts for the lifetime of the Spark application; call the jobs directly to persist it.
"""
