"""Spark-native ELT and analytics for daily observations that are revised over time.

Raw JSON responses are landed as bronze documents, flattened into run-dated silver
Parquet, deduplicated into a typed staging model, enriched with daily metrics and
rolled up into a monthly mart, with data-quality checks after each build.

Subpackages:

- ``functions``: ``Column -> Column`` building blocks (rounding, slugs, flags, bands, JSON).
- ``operators``: ``DataFrame -> DataFrame`` steps (dedup, flatten, aggregates, checks, audits).
- ``sources``: reading and writing the lake layers and the catalog, and HTTP fetching.
- ``plans``: the models, the rerunnable jobs and the named queries over a table folder.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "schemas", "settings"]
