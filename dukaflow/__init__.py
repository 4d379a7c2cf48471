"""Retail supply-chain reporting on Apache Spark.

Reports live in :mod:`dukaflow.plans`, each a function ``(spark, source, ...)``
returning a DataFrame; :mod:`dukaflow.streaming` keeps four of them current
from file feeds. See the README for how to run them.
"""
