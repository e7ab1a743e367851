"""Sinks: year-partitioned Parquet, single-year rewrites, compaction, CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_by_year(df: DataFrame, path: str, mode: str = "errorifexists",
                  max_records_per_file: int | None = None) -> None:
    """Store ``df`` as Parquet partitioned by ``year``.

    Each year is a folder that later reads prune to. Mode ``overwrite``
    replaces the whole table, also years that ``df`` no longer has.
    """
    w = df.write.mode(mode).option("partitionOverwriteMode", "static")
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", max_records_per_file)
    w.partitionBy("year").parquet(path)


def replace_year(df: DataFrame, path: str, year: int) -> None:
    """Replace the ``year`` partition of a stored table with the rows of
    ``df`` for that year, also when there are none; other partitions keep
    their files. A run that stops half-way is mended by running it again.
    """
    df.where(F.col("year") == year).drop("year").write.mode("overwrite").parquet(f"{path.rstrip('/')}/year={year}")


def compact_year(spark: SparkSession, src: str, dst: str, year: int, n_files: int = 1) -> None:
    """Rewrite one year of a stored year-partitioned table into exactly
    ``n_files`` Parquet files under ``dst`` (a different folder); the source
    stays unchanged. The year keeps its ``year=`` folder under ``dst``."""
    if src.rstrip("/") == dst.rstrip("/"):
        raise ValueError("compaction needs a destination different from the source")
    rows = spark.read.parquet(src).where(F.col("year") == year)
    # A round-robin repartition gives exactly n_files non-empty partitions
    # whenever the year has at least n_files rows.
    (rows.repartition(n_files).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("year").parquet(dst))


def _csv_field(name: str, data_type: str, always_quote: bool):
    c = F.col(name)
    if data_type == "date":
        text = F.date_format(c, "yyyy-MM-dd")
    elif data_type == "string":
        quoted = F.concat(F.lit('"'), F.regexp_replace(c, '"', '""'), F.lit('"'))
        needs = F.lit(True) if always_quote else c.rlike('[,"\r\n]')
        text = F.when(needs, quoted).otherwise(c)
    else:
        # Doubles print in their shortest form that parses back to the same value.
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def export_csv(df: DataFrame, path: str, always_quote=("out_addr_csv",)) -> None:
    """Write ``df`` as comma-separated text with one header line per file.

    String fields holding a comma, a quote or a line break are quoted, with
    inner quotes doubled; the columns in ``always_quote`` (by default
    ``out_addr_csv``, itself a comma-joined list) are always quoted, so an
    empty value is a quoted empty field while a null is an empty unquoted
    one. Dates are yyyy-MM-dd.

    Each line is built as one text value and written by the CSV writer with
    separator and quote characters that never occur in it, so the writer
    adds the header and leaves the line as built.
    """
    header = ",".join(f.name for f in df.schema.fields)
    fields = [_csv_field(f.name, f.dataType.simpleString(), f.name in always_quote)
              for f in df.schema.fields]
    lines = df.select(F.concat_ws(",", *fields).alias(header))
    (lines.write.mode("errorifexists").option("header", "true")
     .option("sep", "\u0001").option("quote", "\u0000").option("escapeQuotes", "false")
     .option("emptyValue", "").csv(path))
