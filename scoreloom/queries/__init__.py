"""Example queries on a shop dataset whose models predict whether a member will make a purchase.

Each query takes a Spark session and the folder containing the shop's Parquet tables. Queries never modify
those tables; all writes go to a scratch run under `spark.checkpoint.dir`. Each module has a companion `_sql`
module with equivalent DuckDB SQL, which the tests use as the reference implementation.
"""
