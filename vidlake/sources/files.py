"""File sources and sinks: headed CSV, day-partitioned Parquet, JSON documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vidlake.sources.landed_csv import NULL_MARK

# CSV written and read with these options round-trips every string: quotes
# are doubled, padding is kept, NULL is an empty unquoted field and '' is "".
CSV_WRITE = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}
CSV_READ = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARK,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}

DAY_PARTS = ["Year", "Month", "Day"]


def write_single_csv(df: DataFrame, path: str, header: Sequence[str], single_file: bool = True) -> None:
    """Replace ``path`` with one headed CSV file of ``df``'s rows.

    The rows are computed in parallel and shuffled to one writer; a single
    file is what downstream readers of these small extracts expect. With
    ``single_file=False`` each task writes its own headed part file, for
    outputs too large for one writer; ``read_csv`` reads either layout.
    """
    named = df.toDF(*header)
    if single_file:
        named = named.repartition(1)
    named.write.mode("overwrite").options(**CSV_WRITE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType,
             header: Sequence[str] | None = None) -> DataFrame:
    """Read headed CSV files with every column as declared.

    ``header`` names the columns as the files spell them; they are read
    under those names and renamed to the schema's.
    """
    if header is None:
        return spark.read.schema(schema).options(**CSV_READ).csv(path)
    as_written = T.StructType([T.StructField(h, f.dataType, True) for h, f in zip(header, schema.fields)])
    return spark.read.schema(as_written).options(**CSV_READ).csv(path).toDF(*schema.names)


def string_schema(names: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


def with_day_parts(df: DataFrame, ts_col: str) -> DataFrame:
    """Add zero-padded ``Year``, ``Month`` and ``Day`` strings from a UTC timestamp."""
    ts = F.col(ts_col)
    return (df.withColumn("Year", F.date_format(ts, "yyyy"))
              .withColumn("Month", F.date_format(ts, "MM"))
              .withColumn("Day", F.date_format(ts, "dd")))


def write_parquet_by_day(df: DataFrame, root: str, ts_col: str) -> None:
    """Replace the whole tree under ``root`` with ``Year=/Month=/Day=`` folders.

    A rebalance on the day columns gives few files per day while adaptive
    execution splits a day that holds far more rows than the others.
    """
    parted = with_day_parts(df, ts_col).hint("rebalance", *DAY_PARTS)
    (parted.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(*DAY_PARTS).parquet(root))


def read_parquet_by_day(spark: SparkSession, root: str, schema: T.StructType,
                        first_day: str | None = None, last_day: str | None = None) -> DataFrame:
    """Read a day-partitioned tree; folder values come back as the strings in the names.

    With ``first_day`` / ``last_day`` (ISO dates, inclusive) only the folders
    of those days are listed and read: the range becomes a predicate on the
    folder columns, which Spark prunes by, since a filter on the timestamp
    column alone prunes no folder.
    """
    full = T.StructType(list(schema.fields) + [T.StructField(p, T.StringType(), True)
                                               for p in DAY_PARTS])
    df = spark.read.schema(full).parquet(root)
    day = F.concat_ws("-", *[F.col(p) for p in DAY_PARTS])
    if first_day is not None:
        df = df.where(day >= F.lit(first_day))
    if last_day is not None:
        df = df.where(day <= F.lit(last_day))
    return df


def read_json_documents(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read files that each hold one JSON document, with a declared schema."""
    return spark.read.schema(schema).option("multiLine", "true").json(path)


def read_landed_files(spark: SparkSession, folder: str, dataset: str | None = None) -> DataFrame:
    """Files under ``folder`` as a landing table: one row per file, ``path``, ``dataset`` and ``content``.

    ``dataset`` says what the files hold, as the loads ask for it.
    """
    raw = spark.read.text(folder, wholetext=True)
    return raw.select(F.col("_metadata.file_path").alias("path"), F.lit(dataset).cast("string").alias("dataset"),
                      F.col("value").alias("content"))
