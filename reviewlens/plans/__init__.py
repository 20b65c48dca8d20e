"""Jobs: functions of ``(spark, data_dir)`` that read the stored tables of ``data_dir``, run
operators and, where a stage publishes a table, write it into a fresh workspace folder below
``spark.checkpoint.dir``."""
