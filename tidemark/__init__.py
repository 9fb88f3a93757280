"""tidemark: consumption forecasting and sales-pipeline analytics on Apache Spark.

The package is a set of DataFrame-to-DataFrame functions:

* ``tidemark.sources``   - declared input schemas, table loading, snapshots, stores
* ``tidemark.functions`` - Column expressions (fiscal calendar, paths, notes, formats)
* ``tidemark.operators`` - general relational building blocks (hierarchy join, pivots,
  top-1 per key, newest version per key, ...)
* ``tidemark.plans``     - the domain jobs (reference data, use-case pipeline, ramp
  projections, forecast waterfall, KPIs, growth comparisons, refreshes)
* ``tidemark.streaming`` - the streaming upsert of daily usage
* ``tidemark.jobs``      - one ``(spark, base_dir)`` entry point per job
"""

__version__ = "0.2.0"
