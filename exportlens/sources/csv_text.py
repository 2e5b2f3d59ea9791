"""Headed CSV files read as all-text rows, with each file's own header.

The shop's exports are comma-separated UTF-8 with ``"`` quoting and ``""``
for a quote inside a cell. Quoted cells may hold commas and line breaks, lines
end in LF or CRLF, and files may start with a byte-order mark. Every file has
its own header, and headers differ between files (reordered, extra or missing
columns), so one schema for all files would misalign cells.

How it runs, all inside Spark with built-in functions:

1. Lines come from Spark's splittable text source split on ``\\n`` only, so a
   CR stays visible and a quoted CRLF is kept as written. Each line carries
   its file, the start of its input split and its row id, which together give
   file order.
2. A record starts on a line that begins outside quotes. Only a quote at the
   start of a cell opens a quoted cell (``5" pipe`` is plain text), so each line
   says where it ends for either way it may begin. These answers are combined
   in two levels: within each split (a window bounded by the split size) and
   across a file's splits (a window over one small row per split), so a large
   file is processed by many tasks and a record crossing a split boundary is
   still found.
3. Lines of multi-line records are grouped per record; single-line records,
   the vast majority, need no grouping.
4. Cells are split with one regular expression and unquoted.

Blank lines are no row; a whitespace-only line is a row whose first cell is
that text. Nothing is trimmed. Empty cells are NULL.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

# What stands between a cell's opening quote and the closing one; "" is a quote.
QUOTED_TEXT = r'(?:[^"]++|"")*+'
# A cell that ends on its line: quoted, with any text after the closing quote kept, or plain.
WHOLE_CELL = rf'(?:"{QUOTED_TEXT}"[^,]*+|(?!")[^,]*+)'
# Lines that end inside a quoted cell, when they begin outside or inside one.
OPENS_REGEX = rf'^\uFEFF?+(?:{WHOLE_CELL},)*+"{QUOTED_TEXT}\z'
STAYS_OPEN_REGEX = rf'^{QUOTED_TEXT}(?:"[^,]*+,(?:{WHOLE_CELL},)*+"{QUOTED_TEXT})?+\z'
# One cell of a record after a leading comma; a quote left open runs to the record's end.
CELL_REGEX = rf',("{QUOTED_TEXT}(?:"[^,]*+)?+|[^,]*+)'
BOM = "\ufeff"


def read_lines(spark: SparkSession, root: str, name_glob: str | None = None,
               nested: bool = True) -> DataFrame:
    """Every line of every file below ``root``: folder, file_name, split, position, text.

    ``folder`` is the file's directory relative to ``root``. ``name_glob``
    reads only files whose name matches it (Spark's ``pathGlobFilter``), and
    ``nested=False`` leaves out the files of subfolders.
    """
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", str(nested).lower())
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    raw = (reader.text(root)
           .select(F.col("value").alias("_text"),
                   F.col("_metadata.file_path").alias("_path"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_idx")))
    root_path = root.split("://", 1)[-1].rstrip("/")
    rel = F.regexp_extract(F.url_decode(F.replace(F.col("_path"), F.lit("+"), F.lit("%2B"))), r"^.*?" + _regex_escape(root_path)
                           + r"/(.*)$", 1)
    return raw.select(
        F.regexp_extract(rel, r"^(.*)/[^/]*$", 1).alias("folder"),
        F.regexp_extract(rel, r"([^/]*)$", 1).alias("file_name"),
        "_block", "_idx", "_text")


def body_lines(files: DataFrame, key_cols: list[str], body: str = "body") -> DataFrame:
    """Lines of files held as text in a column (one row per file)."""
    exploded = files.select(*key_cols, F.posexplode(F.split(F.col(body), "\n", -1)).alias("_idx", "_text"))
    return exploded.select(*key_cols, F.lit(0).cast("long").alias("_block"),
                           F.col("_idx").cast("long").alias("_idx"), "_text")


def _regex_escape(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\/" else ch for ch in text)


def _inside_before(lines: DataFrame, ends: tuple[Column, Column], before: WindowSpec) -> DataFrame:
    """Adds ``_in0`` and ``_in1``: whether a row begins inside quotes (1) or not (0), if the window's first row
    begins outside or inside. ``ends`` tells the same of each row's end.

    The last row that ends alike either way settles it, but for the rows since that swap the two.
    """
    from0, from1 = ends
    swaps = F.coalesce(F.sum(F.when(from0 > from1, 1).otherwise(0)).over(before), F.lit(0))
    settled = F.last(F.when(from0 == from1, (from0 + F.col("_swaps")) % 2), ignorenulls=True).over(before)
    lines = lines.withColumn("_swaps", swaps).withColumn("_settled", settled)
    for start in (0, 1):
        lines = lines.withColumn(f"_in{start}", (F.coalesce("_settled", F.lit(start)) + F.col("_swaps")) % 2)
    return lines.drop("_swaps", "_settled")


def records(lines: DataFrame, key_cols: list[str], staged: bool = False) -> DataFrame:
    """Assemble CSV records from ordered lines and split them into cells.

    Input: ``key_cols`` naming the file, ``_block`` (split start), ``_idx``
    (order within the split) and ``_text``. Output: ``key_cols``, ``row_no``
    (0 for the header, then 1, 2, ... for data rows, blank lines skipped) and
    ``cells`` (array of text, NULL for empty cells).

    The line positions come from a row id, which Spark treats as
    nondeterministic, so it cannot share the scan between the two passes the
    prefix sums need. With ``staged`` the two shared intermediates are kept
    while the result is written once to the checkpoint folder
    (``spark.checkpoint.dir``), and the checkpointed records are returned.
    """
    keys = [F.col(k) for k in key_cols]
    stripped = F.regexp_replace("_text", "\r\\z", "")
    local = Window.partitionBy(*keys, "_block").orderBy("_idx")
    quoted = F.contains("_text", F.lit('"'))
    lines = (lines.withColumn("_e0", F.when(quoted & F.col("_text").rlike(OPENS_REGEX), 1).otherwise(0))
             .withColumn("_e1", F.when(~quoted | F.col("_text").rlike(STAYS_OPEN_REGEX), 1).otherwise(0))
             .withColumn("_nb", F.length(stripped) > 0))
    lines = _inside_before(lines, (F.col("_e0"), F.col("_e1")), local.rowsBetween(Window.unboundedPreceding, -1))
    even_start = F.when((F.col("_in0") == 0) & F.col("_nb"), 1).otherwise(0)
    odd_start = F.when((F.col("_in1") == 0) & F.col("_nb"), 1).otherwise(0)
    lines = (lines.withColumn("_s0", F.sum(even_start).over(local))
             .withColumn("_s1", F.sum(odd_start).over(local)))
    kept: list[DataFrame] = []
    if staged:
        lines = lines.persist(StorageLevel.MEMORY_AND_DISK)
        kept.append(lines)

    def end(start: str) -> Column:
        return F.when(F.col(start) == 0, F.col("_e0")).otherwise(F.col("_e1"))

    splits = lines.groupBy(*keys, "_block").agg(F.max_by(end("_in0"), "_idx").alias("_x0"),
                                                F.max_by(end("_in1"), "_idx").alias("_x1"),
                                                F.sum(even_start).alias("_b0"),
                                                F.sum(odd_start).alias("_b1"))
    per_file = Window.partitionBy(*keys).orderBy("_block")
    before = per_file.rowsBetween(Window.unboundedPreceding, -1)
    splits = (_inside_before(splits, (F.col("_x0"), F.col("_x1")), before)
              .withColumnRenamed("_in0", "_par")
              .withColumn("_bs", F.when(F.col("_par") == 0, F.col("_b0")).otherwise(F.col("_b1")))
              .withColumn("_soff", F.coalesce(F.sum("_bs").over(before), F.lit(0)))
              .select(*key_cols, "_block", "_par", "_soff"))

    placed = lines.join(splits, key_cols + ["_block"])
    lines_in = F.when(F.col("_par") == 0, F.col("_in0")).otherwise(F.col("_in1"))
    placed = placed.withColumn("_in", lines_in)
    is_start = (F.col("_in") == 0) & F.col("_nb")
    is_end = end("_in") == 0
    rec = F.col("_soff") + F.when(F.col("_par") == 0, F.col("_s0")).otherwise(F.col("_s1"))
    placed = (placed.where(~((F.col("_in") == 0) & ~F.col("_nb")))
              .select(*key_cols, "_block", "_idx", "_text",
                      is_start.alias("_start"), is_end.alias("_end"), rec.alias("_rec")))
    if staged:
        placed = placed.persist(StorageLevel.MEMORY_AND_DISK)
        kept.append(placed)

    single = (placed.where(F.col("_start") & F.col("_end"))
              .select(*key_cols, "_rec", F.regexp_replace("_text", "\r\\z", "").alias("_record")))
    parts = F.sort_array(F.collect_list(F.struct("_block", "_idx", "_text")))
    multi = (placed.where(~(F.col("_start") & F.col("_end")))
             .groupBy(*keys, "_rec").agg(parts.alias("_parts"))
             .select(*key_cols, "_rec",
                     F.regexp_replace(F.array_join(F.transform("_parts", lambda p: p["_text"]), "\n"),
                                      "\r\\z", "").alias("_record")))
    recs = single.unionByName(multi)
    text = F.when(F.col("_rec") == 1, F.regexp_replace("_record", "^" + BOM, "")).otherwise(
        F.col("_record"))
    out = recs.select(*key_cols, (F.col("_rec") - 1).alias("row_no"), split_cells(text).alias("cells"))
    if not staged:
        return out
    out = out.checkpoint(eager=True)
    for df in kept:
        df.unpersist()
    return out


def split_cells(record: Column) -> Column:
    """Cells of one record: unquoted, ``""`` made one quote, empty text as NULL."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(CELL_REGEX), 1)

    def one(c: Column) -> Column:
        inner = F.replace(F.regexp_extract(c, f'^"({QUOTED_TEXT})', 1), F.lit('""'), F.lit('"'))
        after = F.regexp_extract(c, rf'(?s)^"{QUOTED_TEXT}"(.*)\z', 1)
        return F.nullif(F.when(c.startswith('"'), F.concat(inner, after)).otherwise(c), F.lit(""))

    return F.transform(raw, one)
