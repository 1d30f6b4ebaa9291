"""Declared schemas and readers for the raw tables.

Every table is read with a declared schema so that a job never depends on
schema inference, and Parquet scans can prune columns and push filters.
Timestamps are UTC instants.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S, _L, _D, _B, _TS = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


MOVIES = _struct(
    ("id", _L), ("title", _S), ("original_title", _S), ("overview", _S), ("tagline", _S),
    ("homepage", _S), ("original_language", _S), ("status", _S), ("release_date", _S),
    ("budget", _L), ("revenue", _L), ("runtime", _D), ("popularity", _D),
    ("vote_average", _D), ("vote_count", _L), ("genres", _S), ("keywords", _S),
    ("production_companies", _S), ("production_countries", _S), ("spoken_languages", _S),
)

CREDITS = _struct(("movie_id", _L), ("title", _S), ("cast", _S), ("crew", _S))

PRICE_INDEX_MONTHLY = _struct(
    ("series_id", _S), ("year", _S), ("period", _S), ("value", _S), ("footnote", _S)
)

_LIST = T.ArrayType(_S)
SCORE_REQUESTS = _struct(
    ("request_id", _L), ("sent_at", _TS), ("received_at", _TS), ("title", _S),
    ("budget", _D), ("runtime", _D), ("release_date", _S), ("belongs_to_collection", _B),
    ("homepage", _S), ("director", _S), ("genres", _LIST), ("production_companies", _LIST),
    ("production_countries", _LIST), ("lead_actors", _LIST), ("keywords", _LIST),
)

PREDICTIONS = _struct(
    ("request_id", _L), ("scored_at", _TS), ("model_version", _S),
    ("probability", _D), ("threshold", _D),
)

RUN_METRICS = (
    "cv_f2", "train_f2", "val_f2", "test_f2", "baseline_f2", "tuned_f2", "improvement",
    "avg_prec", "roc_auc", "f1", "precision", "recall",
)
RUN_TAGS = (
    "run_type", "stage", "model_type", "feature_version", "selection_method",
    "split_mode", "registry_name", "alias",
)
RUNS = _struct(
    ("run_id", _S), ("start_time", _TS), ("status", _S),
    *[(t, _S) for t in RUN_TAGS], *[(m, _D) for m in RUN_METRICS],
)

RUN_FEATURES = _struct(("run_id", _S), ("feature", _S), ("mean_abs", _D), ("mean_hit", _D), ("mean_non_hit", _D))
GENRE_PREDICTIONS = _struct(("movie_id", _L), ("model_version", _S), ("scored_at", _TS), ("genres", _LIST))

SCHEMAS: dict[str, T.StructType] = {
    "run_features": RUN_FEATURES,
    "genre_predictions": GENRE_PREDICTIONS,
    "movies": MOVIES,
    "credits": CREDITS,
    "price_index_monthly": PRICE_INDEX_MONTHLY,
    "score_requests": SCORE_REQUESTS,
    "predictions": PREDICTIONS,
    "runs": RUNS,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one Parquet file per table."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


# The CSV parser reports an unquoted empty cell as this marker, which then
# reads as null, while a quoted empty cell ("") stays an empty string.
UNQUOTED_EMPTY = "\u0000"


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of header CSV files as one ``text`` each, without the headers.

    Tasks read byte ranges, so that one large file is read by many of them,
    although line breaks inside quotes don't end a record. Each range adds up
    the quotes of its lines; whether their number in the ranges before is even
    tells which lines begin a record. Only these sums, one row per range, are
    put in order over a whole file. A header is one line.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("range"),
        F.monotonically_increasing_id().alias("line"), "value",
    )
    so_far = Window.partitionBy("file", "range").orderBy("line")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    counted = lines.withColumns({
        "quotes": F.sum(quotes).over(so_far),
        "header": (F.col("range") == 0) & (F.row_number().over(so_far) == 1),
    }).withColumn("even", (F.col("quotes") - quotes) % 2 == 0)

    before = Window.partitionBy("file").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counted.groupBy("file", "range").agg(
        F.max("quotes").alias("_quotes"),
        F.max(F.when(F.col("even"), F.col("line"))).alias("_even"),
        F.max(F.when(~F.col("even"), F.col("line"))).alias("_odd"),
        F.max(F.col("header") & F.col("value").endswith("\r")).alias("_returns"),
    ).withColumns({
        "outside": F.coalesce(F.sum("_quotes").over(before), F.lit(0)) % 2 == 0,
        "returns": F.max("_returns").over(Window.partitionBy("file")),
    }).withColumn("_last", F.when(F.col("outside"), F.col("_even")).otherwise(F.col("_odd")))
    ranges = ranges.select("file", "range", "outside", "returns", F.last("_last", True).over(before).alias("carried"))

    begins = F.when(F.col("even") == F.col("outside"), F.col("line"))
    told = counted.join(ranges, ["file", "range"]).withColumn("record", F.coalesce(F.last(begins, True).over(so_far), "carried"))
    parts = F.array_sort(F.collect_list(F.struct("range", "line", "value")))
    text = F.array_join(F.transform(parts, lambda part: part["value"]), "\n")
    records = told.where(~F.col("header")).groupBy("record", "returns").agg(text.alias("text"))
    return records.select(F.when(F.col("returns"), F.regexp_replace("text", r"\r\z", "")).otherwise(F.col("text")).alias("text"))


def read_csv_table(spark: SparkSession, path: str, name: str, key_aliases: dict | None = None) -> DataFrame:
    """Read a header CSV whose quoted cells may hold JSON text and line breaks of any kind.

    Doubled quotes inside cells stand for one quote. Empty lines are left out.
    Credits files that name their key ``id`` instead of ``movie_id`` are
    accepted: pass ``key_aliases={"id": "movie_id"}`` (the default for
    ``credits``). Columns without a declared type are ignored.
    """
    schema = SCHEMAS[name]
    aliases = key_aliases if key_aliases is not None else ({"id": "movie_id"} if name == "credits" else {})
    header = [aliases.get(c, c) for c in spark.read.option("header", True).csv(path).columns]
    types = {f.name: f.dataType.simpleString() for f in schema.fields}
    declared = ", ".join(f"`{c}` {types.get(c, 'string')}" for c in header)
    cells = F.from_csv("text", declared, {
        "escape": '"', "quote": '"', "nullValue": UNQUOTED_EMPTY, "multiLine": "true", "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    })
    records = csv_records(spark, path).where(F.col("text") != "").select(cells.alias("cells"))
    return records.select(*[F.col(f"cells.{c}") for c in schema.fieldNames() if c in header])


def write_csv_table(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a header CSV that ``read_csv_table`` reads back.

    Surrounding spaces are kept and empty strings are written as ``""``,
    so padded text, blank strings and truncated JSON cells come back
    exactly; nulls are written as nothing and read back as nulls.
    """
    (
        df.write.mode("overwrite")
        .options(header=True, escape='"', quote='"', emptyValue='""',
                 ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .csv(path)
    )
