"""Jobs: functions of ``(spark, tables_dir)`` that read the tables and return results."""
