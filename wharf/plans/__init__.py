"""Entity extracts, loads and the runnable jobs that take ``(spark, source_dir)``."""
