"""Raw JSON Lines files, compressed or not, landed with their date and line numbers.

A source's files lie below a folder of its name; the last date in a file's path
(``2024-01-31`` or ``2024/01/31``) is the file's date.  Each source has its own
landing table, which keeps the text of every document beside its parsed form.
Lines that are not one JSON value go to a quarantine table, with their place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultkit.functions import documents as D
from vaultkit.functions.keys import where_computed
from vaultkit.operators.ordering import cut_lineage
from vaultkit.sources.feeds import parse_feed
from vaultkit.sources.landing import ensure_namespace, landing_name, read_jsonl

FILE_DATE = r".*(\d{4})[-/](\d{2})[-/](\d{2})"
PLACE = ["file_name", "file_date", "line_no"]
QUARANTINE = "quarantine"


def parse_files(lines: DataFrame) -> DataFrame:
    """Parse numbered lines once and store the result: ``file_name, file_date, line_no, line, src, rejected``.

    ``rejected`` lines are not exactly one JSON value; blank lines are dropped.
    """
    date = F.concat_ws("-", *[F.regexp_extract("file_name", FILE_DATE, i) for i in (1, 2, 3)]).try_cast("date")
    parsed = where_computed(parse_feed(lines), ~F.col("blank"))
    return cut_lineage(parsed.select("file_name", date.alias("file_date"), "line_no", "line", F.col("doc").alias("src"),
                                     (~F.col("parsed")).alias("rejected")))


def landed(parsed: DataFrame) -> DataFrame:
    return parsed.where("not rejected").drop("rejected")


def quarantined(parsed: DataFrame, source: str) -> DataFrame:
    return parsed.where("rejected").select(F.lit(source).alias("source"), *PLACE, F.lit("not_json").alias("reason"), "line")


def land_files(spark: SparkSession, manifest: DataFrame, root: str, *, location_root: str | None = None) -> list[str]:
    """Append the files of every source that ``manifest`` (columns ``schema, table``) lists to its landing table.

    Tables are created when missing; files landed before are landed again.
    Returns the names of the landing tables.  The manifest is a list of tables,
    so it is collected; the data is not.
    """
    tables = []
    for schema, source in sorted({(r["schema"], r["table"]) for r in manifest.select("schema", "table").collect()}):
        ensure_namespace(spark, schema, f"{location_root.rstrip('/')}/{schema}.db" if location_root else None)
        parsed = parse_files(read_jsonl(spark, f"{root.rstrip('/')}/{source}", recursiveFileLookup=True))
        tables.append(f"`{schema}`.`{landing_name(source)}`")
        landed(parsed).write.mode("append").format("parquet").saveAsTable(tables[-1])
        quarantined(parsed, source).write.mode("append").format("parquet").saveAsTable(f"`{schema}`.`{QUARANTINE}`")
    return tables


def describe_files(landing: DataFrame, source: str) -> DataFrame:
    """``source, file_date, line_no, line, kind, field_count`` of the documents in a landing table."""
    kinds = landing.withColumn("kind", D.variant_kind("src"))
    return kinds.select(F.lit(source).alias("source"), "file_date", "line_no", "line", "kind", D.field_count("src", "kind").alias("field_count"))
