"""The delivery log itself: when files arrived and which ones came again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exportlens.sources.drops import FILE_KEY

EXPORT_DATE_REGEX = r"([0-9]{4}-[0-9]{2}-[0-9]{2})"


def utc_date(ts) -> F.Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    days = F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def late_deliveries(deliveries: DataFrame) -> DataFrame:
    """Per delivery: export date, arrival date (UTC), days late and whether it repeats.

    A delivery repeats when an earlier one (by arrival, then file_id) has the
    same folder, name and content; content is compared by digest and length.
    The window holds only one file's deliveries. Input: file_id, folder,
    file_name, arrived_at, body.
    """
    sig = F.concat_ws(":", F.sha2(F.col("body"), 256), F.length("body").cast("string"))
    first = Window.partitionBy(*FILE_KEY, "_sig").orderBy("arrived_at", "file_id")
    export_date = F.try_to_date(F.regexp_extract(F.col("folder"), EXPORT_DATE_REGEX, 1), "yyyy-MM-dd")
    return (deliveries.withColumn("_sig", sig)
            .withColumn("_n", F.row_number().over(first))
            .select("file_id", "folder", "file_name", export_date.alias("export_date"),
                    utc_date(F.col("arrived_at")).alias("arrived_date"),
                    F.datediff(utc_date(F.col("arrived_at")), export_date).alias("days_late"),
                    (F.col("_n") > 1).alias("redelivery")))


LATE_DELIVERIES_SQL = """SELECT file_id, folder, file_name,
       CAST(regexp_extract(folder, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS export_date,
       DATE '1970-01-01' + CAST(floor(epoch(arrived_at) / 86400) AS INTEGER) AS arrived_date,
       CAST(DATE '1970-01-01' + CAST(floor(epoch(arrived_at) / 86400) AS INTEGER)
            - CAST(regexp_extract(folder, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS INTEGER) AS days_late,
       row_number() OVER (PARTITION BY folder, file_name, sha256(body), length(body)
                          ORDER BY arrived_at, file_id) > 1 AS redelivery
FROM export_files"""
