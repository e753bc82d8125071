"""End-to-end jobs: each reads a folder of tables and returns its result as a DataFrame.

Every job has the signature ``job(spark, folder) -> DataFrame``. Jobs that must also produce
files write them below the session's shared checkpoint folder and return what they wrote.
"""
