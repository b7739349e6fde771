"""borrowlens: borrower credit data from dirty records to live classifications, on Spark.

Subpackages:

- ``functions``: column expressions (lenient casts, category codes, durations, message codecs).
- ``operators``: ``DataFrame -> DataFrame`` steps (statistics, outlier fences, repairs, quality reports, model).
- ``sources``: readers and writers (tables, CSV, CSV intake lines, messages, prediction table).
- ``streaming``: Structured Streaming scoring, sinks, fan-out and scheduled runs.
- ``plans``: end-to-end jobs and named queries built from the pieces above.
"""

__version__ = "0.1.0"
