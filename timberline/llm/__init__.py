"""Preparation of language-model training data as Spark jobs.

Each module holds one operator over DataFrames and the job that runs it on a
landing folder. Nothing else in the package imports this subpackage.
"""
