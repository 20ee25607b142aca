"""Jobs over a folder of market tables.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` under their declared schemas, and returns the result
DataFrame. Optional keyword parameters carry the operator settings.
"""
