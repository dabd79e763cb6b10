"""Jobs and table bindings: each function takes ``(spark, base)`` where ``base`` is a folder
holding the input tables as ``<name>.parquet``, and returns a DataFrame."""
