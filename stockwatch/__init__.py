"""Stock monitoring and alerting on Spark DataFrames and Structured Streaming.

Operators are lazy functions from DataFrames to DataFrames (`stockwatch.operators`), composite
jobs combine them (`stockwatch.plans`), streaming twins keep them running continuously
(`stockwatch.streaming`), and `stockwatch.jobs` wires each one to the tables of a data folder.
"""
