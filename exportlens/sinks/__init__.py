"""Where data goes: catalog tables by append or all-or-nothing replace, JDBC."""

from exportlens.sinks.tables import (LoadResult, load_append, load_counted, load_replace,
                                     overwrite_partitions, publish, upsert_latest)

__all__ = ["LoadResult", "load_append", "load_counted", "load_replace", "overwrite_partitions",
           "publish", "upsert_latest"]
