"""tallyspark: flight performance, word-pair statistics and completeness checks as Spark jobs.

``functions`` holds column expressions, ``sources`` readers and writers,
``operators`` DataFrame-to-DataFrame steps, ``plans`` whole jobs and the query
functions over a folder of tables, and ``streaming`` the Structured Streaming jobs.
"""
