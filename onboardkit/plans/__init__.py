"""End-to-end jobs and named queries.  Each query function takes ``(spark, base_dir)``."""
