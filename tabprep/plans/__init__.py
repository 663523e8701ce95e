"""Whole jobs over a folder of quote tables: one function of (spark, tables_dir) per job."""
