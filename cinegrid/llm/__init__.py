"""Operators for preparing language-model training data.

Each module holds one operator: functions from DataFrame to DataFrame, and a
job taking ``(spark, root)`` that applies it to a whole table under ``root``.
"""
