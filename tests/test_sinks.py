"""Append, all-or-nothing replace, upsert and publish on catalog tables."""

import uuid

import pytest

from exportlens.sinks import tables as sink


def db():
    return f"t_{uuid.uuid4().hex[:10]}"


def bag(df):
    return sorted(tuple(r) for r in df.collect())


def test_append_matches_by_name_and_keeps_duplicates(spark, scratch):
    t = f"{db()}.orders"
    a = spark.createDataFrame([("1", "x"), ("1", "x")], "Id string, Status string")
    sink.load_append(a, t, scratch)
    reordered = spark.createDataFrame([("y", "2")], "Status string, Id string")
    assert sink.load_append(reordered, t, scratch).rows_loaded == 1
    absent = spark.createDataFrame([("3",)], "Id string")
    sink.load_append(absent, t, scratch)
    assert bag(spark.table(t)) == [("1", "x"), ("1", "x"), ("2", "y"), ("3", None)]
    unknown = spark.createDataFrame([("4", "z")], "Id string, Notes string")
    with pytest.raises(ValueError):
        sink.load_append(unknown, t, scratch)


def test_replace_keeps_old_rows_when_empty_or_failing(spark, scratch):
    t = f"{db()}.customers"
    first = spark.createDataFrame([("1", "A")], "Id string, Name string")
    assert sink.load_replace(first, t, scratch).status == "loaded"
    empty = spark.createDataFrame([], "Id string, Name string")
    assert sink.load_replace(empty, t, scratch) == sink.LoadResult(t, 0, "empty")
    bad = spark.createDataFrame([("2", "B", "?")], "Id string, Name string, Other string")
    assert sink.load_replace(bad, t, scratch, on_error="report").status == "failed"
    with pytest.raises(ValueError):
        sink.load_replace(bad, t, scratch)
    assert bag(spark.table(t)) == [("1", "A")]
    second = spark.createDataFrame([("2", "B"), ("3", None)], "Id string, Name string")
    sink.load_replace(second, t, scratch)
    assert bag(spark.table(t)) == [("2", "B"), ("3", None)]


def test_upsert_is_idempotent(spark, scratch):
    t = f"{db()}.current"
    rows = spark.createDataFrame(
        [("1", "old", "a", 1), ("1", "new", "b", 2), ("2", "only", "a", 1)],
        "Id string, Name string, folder string, row_no long")
    sink.upsert_latest(rows, t, scratch, "Id", ["Name"], ["folder", "row_no"])
    first = bag(spark.table(t))
    sink.upsert_latest(rows, t, scratch, "Id", ["Name"], ["folder", "row_no"])
    assert bag(spark.table(t)) == first == [("1", "new", "b", 2), ("2", "only", "a", 1)]


def test_publish_replaces_whole_table(spark, scratch):
    t = f"{db()}.series"
    sink.publish(spark.createDataFrame([(1, "a")], "position int, label string"), t, scratch)
    out = sink.publish(spark.createDataFrame([(2, "b")], "position int, label string"), t, scratch)
    assert bag(out) == [(2, "b")]


def test_text_range_predicates_cover_every_row_once():
    from exportlens.sources.jdbc import text_range_predicates
    for order in (str, str.casefold, lambda text: text[::-1]):  # a database may sort text in its own way
        predicates = text_range_predicates("Id", ["B", "a", "x'y"])
        for value in ["", "A", "a", "B", "b", "x'y", "z", None]:
            def holds(predicate):
                if predicate.endswith("IS NULL"):
                    return value is None
                below = [part for part in predicate.split(" AND ") if " < " in part]
                limit = lambda part: part.split("'", 1)[1].rstrip(")")[:-1].replace("''", "'")
                return value is not None and all((order(value) < order(limit(part))) != part.startswith("NOT") for part in below)
            assert sum(map(holds, predicates)) == 1


def test_text_column_types_keep_every_column_nullable_text():
    from exportlens.sinks.jdbc import text_column_types
    assert text_column_types(["Id", "Items"], 100) == '"Id" VARCHAR(100), "Items" VARCHAR(100)'


def test_load_counted_reports_instead_of_raising(spark, scratch):
    t = f"{db()}.orders"
    good = spark.createDataFrame([("1", "x")], "Id string, Status string")
    assert sink.load_counted(good, t, scratch, mode="append") == sink.LoadResult(t, 1, "loaded")
    unknown = spark.createDataFrame([("2", "y")], "Id string, Notes string")
    assert sink.load_counted(unknown, t, scratch, mode="append", on_error="report").status == "failed"
    empty = spark.createDataFrame([], "Id string, Status string")
    assert sink.load_counted(empty, t, scratch, mode="replace").status == "empty"
    assert bag(spark.table(t)) == [("1", "x")]
