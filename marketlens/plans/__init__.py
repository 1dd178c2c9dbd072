"""Jobs: each reads stored tables from a base folder and returns a DataFrame.

Every job has the signature ``job(spark, base)`` where ``base`` is the folder
holding the tables as ``{name}.parquet``.  Jobs compose the operators of
``marketlens.operators`` into one lazy plan; the few that must persist
something (a merged table version, an archive, an export) write under the
session's shared storage folder and return what they wrote.
"""
