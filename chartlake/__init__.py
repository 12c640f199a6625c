"""chartlake: a Spark-native engine for a daily film and series popularity chart.

It turns fetched chart pages, id lookups, popularity readings and nested JSON
documents into typed staging tables, a star schema with many-to-many bridges,
a daily rank fact with rises, falls, joiners and leavers, and the measures and
display columns a reporting model computes on top. Every operator is a plain
DataFrame function, so Catalyst plans and Spark distributes all of the work.

Subpackages:

- ``sources``: declared-schema readers, writers and payload selection.
- ``functions``: column expressions (labels, keys, safe casts).
- ``operators``: DataFrame-to-DataFrame operators (chart, popularity,
  ranking, documents, star schema, calendars, measures, display profiles).
- ``plans``: jobs that read, transform and write tables, the semantic model,
  and named queries over a folder of raw tables.
- ``streaming``: Structured Streaming versions of the landing and fact jobs.
"""

__version__ = "0.1.0"
