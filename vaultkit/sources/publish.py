"""Publishing results by name and replacing tables with query results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def publish(df: DataFrame, name: str) -> DataFrame:
    """Expose a lazy result as a temporary view; each read recomputes it."""
    df.createOrReplaceTempView(name)
    return df


def require_not_null(df: DataFrame, columns) -> DataFrame:
    """Fail the job if any of ``columns`` is NULL (checked while the data is written)."""
    out = df
    for c in columns:
        out = out.withColumn(c, F.when(F.col(c).isNull(), F.raise_error(
            F.lit(f"NULL value in NOT NULL column {c}"))).otherwise(F.col(c)))
    return out.select(*df.columns)


def materialize(df: DataFrame, path: str, *, not_null=(), partition_by=(), mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (rejecting NULLs in ``not_null``) and read it back."""
    writer = require_not_null(df, not_null).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
