"""Ready-made jobs over the named tables of one folder, each a function of ``(spark, tables_dir)``."""
