"""Jobs: functions of ``(spark, tables_dir)`` that read the named tables under
``tables_dir``, compose the operators and return the result DataFrame."""
