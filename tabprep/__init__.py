"""tabprep: wide-table classification prep, training and evaluation on Spark.

The library takes a wide, messy labelled table and its unlabelled twin to
evaluated yes/no predictions without leaving Spark:

* ``tabprep.sources``    declared schemas, readers, writers and the shared work folder
* ``tabprep.functions``  column roles, the id hash, long-format and prefix-sum helpers
* ``tabprep.operators``  DataFrame-to-DataFrame profiles, cleaning estimators,
                         encoders, model fitting and metrics
* ``tabprep.plans``      whole jobs over a folder of tables, one function per job
* ``tabprep.streaming``  the same jobs fed by Structured Streaming
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
