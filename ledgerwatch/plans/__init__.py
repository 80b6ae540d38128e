"""End-to-end jobs over a folder of ``<table>.parquet`` tables.

Every job takes ``(spark, root)`` and returns a DataFrame (streaming jobs run
to completion and return what they wrote, read back). Parameters that a
deployment would set have keyword defaults.
"""
