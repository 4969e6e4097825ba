"""candlelake: exchange candle pipelines and table checks on Spark.

Layers:

* ``sources``   – table readers, venue specs, payload decoding and raw landing.
* ``functions`` – column expressions (epoch times, keys, exact decimals, URLs, geo).
* ``operators`` – DataFrame-to-DataFrame transforms: staging, candle marts,
  reshaping, data-quality checks, landing monitors, history and incremental merges.
* ``plans``     – end-to-end jobs that read a folder of tables and compose operators.
* ``streaming`` – Structured Streaming versions of the landing and fact jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
