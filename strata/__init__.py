"""strata: a layered (Bronze, Silver, Gold) cleaning engine for dirty banking records on Spark.

Generic DataFrame operators live in ``operators``, column expressions in ``functions``,
readers and writers in ``sources``, the banking pipeline, its reports and load-by-load builds in
``plans``, and Structured Streaming over arriving files in ``streaming``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
