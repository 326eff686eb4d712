"""Whole jobs of ``(spark, data_dir)``: ``training``, ``feed`` and ``streams``;
``sql/`` holds reference SQL for DuckDB over the same tables."""
