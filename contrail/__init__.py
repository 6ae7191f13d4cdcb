"""contrail: aircraft position reports from landed feed snapshots to hourly traffic tables, on Spark.

Layers: landed polls -> raw state vectors (bronze) -> cleaned reports
(silver) -> hourly summaries (gold). Every transformation is a
``DataFrame -> DataFrame`` function built from Spark's own expressions, usable
on batch and streaming input; ``contrail.plans`` holds the jobs that read a
folder of tables and publish results.
"""
