"""martkit: Spark jobs that turn raw trade, taxi, retail, order and web-shop records into
clean tables, marts, quality reports and maintained Parquet tables.

Subpackages:

- ``sources``: table readers, validated CSV/JSON loaders, versioned Parquet tables, file layout.
- ``functions``: reusable ``Column`` builders (parsing, currency conversion, week buckets).
- ``operators``: DataFrame -> DataFrame building blocks (cleaning, joins, ranking, quality
  checks, statistics, table maintenance).
- ``plans``: the end-to-end jobs per domain, plus entry points that take a folder of input
  tables.
- ``streaming``: Structured Streaming jobs (incremental ingest, flagging, weekly aggregates).
"""

__all__ = ["session"]
