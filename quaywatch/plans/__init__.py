"""Predefined queries. Each takes a SparkSession and a folder of input tables and returns a DataFrame.

Queries that run a job use a new scratch warehouse and read their results back from it. To persist
the tables, call the job directly with your own `Warehouse`.
"""
