"""Named report queries. Each module has DataFrame-level operators (``f(df, ...)``) and
``run_*`` jobs of ``(spark, data_dir)`` that read the input tables and call them."""
