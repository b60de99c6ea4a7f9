"""Operators that turn a raw document corpus into training data for language models.

Each module holds one operator as ``DataFrame -> DataFrame`` functions, and at its end a job
``(spark, folder)`` that applies it to the tables in a folder.  Nothing outside this package
imports it.
"""
