"""Query plans: each function takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the landed ``responses`` table and the stored catalog tables as
``<folder>/<table>.parquet``. The plans compose the operators of ``shelfwise.operators``.
"""
