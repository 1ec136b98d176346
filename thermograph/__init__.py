"""Weather-station analytics on Spark.

Decodes XML station messages, validates and reconciles their temperatures,
keeps the latest population per city from landed JSON files, publishes a live
temperature report, and maintains a full reading history with validity
intervals (a type 2 slowly changing dimension) that stays correct when
messages arrive late, out of order or more than once.

Batch jobs and streaming queries share one set of DataFrame operators:

- ``thermograph.functions``: column-level rules (XML decoding, names, times).
- ``thermograph.sources``: readers and writers for messages, population
  files and the history table.
- ``thermograph.operators``: DataFrame-to-DataFrame operators.
- ``thermograph.plans``: named jobs that read the tables from a folder.
- ``thermograph.streaming``: Structured Streaming queries over the same
  operators.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
