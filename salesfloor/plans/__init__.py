"""Named queries, each a function that takes a Spark session and the folder of source exports.

Queries that can be expressed in SQL have an equivalent SQL file of the same name alongside them.
Queries that run a full job write its tables and models to a scratch folder on shared storage.
"""
