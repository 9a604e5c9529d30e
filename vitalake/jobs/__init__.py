"""Jobs: each reads the raw tables from a folder of Parquet tables, runs the library's
operators, and returns the result as a DataFrame.

Every job has the signature ``job(spark, tables_folder) -> DataFrame``. Jobs that
write a lake put it in a fresh folder under the session's shared checkpoint folder
and return what they read back from it.
"""
