"""pitflow: change-data-capture history and fleet metrics for haul-truck trips, on Spark.

Layers:
  * ``sources``   - table, topic and landing-zone readers and writers (Parquet, Avro, JDBC)
  * ``functions`` - column expressions (cleaning, time arithmetic, exact rounding)
  * ``operators`` - reusable DataFrame operators (CDC unwrap, upserts, SCD2, checks)
  * ``plans``     - the bronze, silver and gold models and the reports built on them
  * ``streaming`` - Structured Streaming jobs that drive the same operators per micro-batch
  * ``jobs``      - one callable per named query, taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
