"""URL filters that apply the lists as they stood when each page was fetched.

Lists change: an entry is added, removed, added again. Its dated changes become validity intervals, and an as-of
join evaluates every capture against the entries active at its fetch time. All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(changes: DataFrame) -> DataFrame:
    """(list, entry, valid_from, valid_to): when each entry was on its list; valid_to is exclusive, NULL if it still is.

    changes: list, entry, action (`add` or `remove`), changed_at. Repeated additions extend nothing, a removal without an
    addition does nothing, and of changes at one time an addition wins. Entries are compared in lower case, without scheme
    and final slash. Rows with a NULL are ignored.
    """
    entry = F.regexp_replace(F.lower(F.trim("entry")), r"^[a-z]+://|/+$", "")
    states = (
        changes.where("list is not null and entry is not null and changed_at is not null and action in ('add', 'remove')")
        .groupBy("list", entry.alias("entry"), "changed_at").agg(F.max(F.col("action") == "add").alias("listed"))
    )
    by_entry = Window.partitionBy("list", "entry").orderBy("changed_at")
    switches = states.withColumn("was", F.lag("listed").over(by_entry)).where("listed != coalesce(was, false)")
    return (
        switches.withColumn("valid_to", F.lead("changed_at").over(by_entry))
        .where("listed").select("list", "entry", F.col("changed_at").alias("valid_from"), "valid_to")
    )


def url_keys(url: Column) -> Column:
    """The entries that would match a URL: its host with all parent domains, and the host with each leading part of the path."""
    address = F.regexp_replace(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#]*@)?", "")
    host = F.lower(F.regexp_extract(address, r"^([^/:?#]*?)\.?(?:[/:?#]|$)", 1))
    path = F.lower(F.regexp_extract(address, r"^[^/?#]*/([^?#]*)", 1))
    labels = F.split(host, r"\.")
    folders = F.filter(F.split(path, "/"), lambda part: part != "")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    paths = F.transform(folders, lambda _, i: F.concat_ws("/", host, F.slice(folders, 1, i + 1)))
    return F.filter(F.array_distinct(F.concat(domains, paths)), lambda key: key != "")


def listed_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per capture: capture_id, url, fetched_at, blocked, entries and since.

    captures: capture_id, url, fetched_at; other columns are ignored. entries holds `list:entry` for every entry active
    at the fetch time that matches the URL, sorted, and since the time from which the first of them applied. A capture
    without URL or fetch time, or fetched outside all intervals, is not blocked and has no entries. Rows repeated under one
    capture_id each come back, with the entries of all of them.
    """
    captures = captures.select("capture_id", "url", "fetched_at")
    intervals = validity_intervals(changes)
    keys = captures.select("capture_id", "fetched_at", F.explode(url_keys(F.col("url"))).alias("entry"))
    active = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    found = keys.join(intervals, "entry").where(active).groupBy("capture_id").agg(
        F.sort_array(F.collect_set(F.concat_ws(":", "list", "entry"))).alias("entries"), F.min("valid_from").alias("since")
    )
    return captures.join(found, "capture_id", "left").select(
        "capture_id", "url", "fetched_at", F.col("entries").isNotNull().alias("blocked"),
        F.coalesce("entries", F.array().cast("array<string>")).alias("entries"), "since",
    )
