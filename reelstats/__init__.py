"""reelstats: ratings analytics and rating prediction as Spark DataFrame operators.

The package is organised by what each layer does:

- ``functions``: column expressions (calendar parts, title parsing, feed validation).
- ``sources``: readers and parsers for the raw rating feed, the movie catalogue and archives.
- ``operators``: DataFrame-to-DataFrame building blocks (enrichment, profiling, splits,
  additive effect models, regression and smoothing).
- ``plans``: the named analyses, each a function of ``(spark, folder)`` returning a DataFrame.
- ``streaming``: Structured Streaming jobs over the incoming feed.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
