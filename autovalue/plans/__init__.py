"""Jobs over a folder of input tables: each takes ``(spark, tables_dir)`` and returns a DataFrame.

Jobs that persist results write them below the session's shared checkpoint
folder (see ``autovalue.workspace``) and return the table read back.
"""
