"""Named jobs and reports. Each public query is a function of
``(spark, table_dir)`` that returns a DataFrame; ``run_*`` functions also
write their report and reject folders."""
