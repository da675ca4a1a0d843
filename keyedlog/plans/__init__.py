"""The keyed-log jobs, each a DataFrame plan over landed tables.

Every module offers plain functions from input DataFrames to a result, plus a
``*_job(spark, tables_dir)`` form that reads the named tables from a folder.
"""
