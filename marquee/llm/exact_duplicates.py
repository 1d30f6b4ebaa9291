"""Exact duplicates: documents whose texts are equal up to runs of white space."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import rows_of, written

SALTS = 64


def one_space(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def duplicate_groups(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, keep_id, group_size, kept, digest``.

    Equal texts are combined three times: within each task (Spark's partial
    aggregation), among the rows of one salt, and among the winners of the
    salts. So a text that fills a third of the table never meets in one task.
    The whole text is part of the key each time; the digest only spreads the
    rows. Should two texts share a digest, their documents are matched by text.

    Of equal texts the smallest ``doc_id`` stays. Rows that repeat a ``doc_id``
    count as copies and are marked alike. A group without any id has a null
    ``keep_id`` and its rows are kept.
    """
    rows = docs.select("doc_id", one_space(F.col("text")).alias("text")).withColumn("digest", digest(F.col("text")))
    salted = (
        rows.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)))
        .groupBy("digest", "salt", "text")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    texts = salted.groupBy("digest", "text").agg(
        F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )
    groups = written(texts.select("digest", "keep_id", "group_size"), "text_groups")
    shared = groups.groupBy("digest").agg(F.count("*").alias("texts")).filter("texts > 1").select("digest")
    if shared.isEmpty():
        marked = rows.select("doc_id", "digest").join(groups, "digest")
    else:
        alone = groups.join(shared, "digest", "left_anti")
        by_text = texts.join(shared, "digest", "left_semi")
        marked = (
            rows.select("doc_id", "digest").join(alone, "digest")
            .unionByName(rows.join(by_text, ["digest", "text"]).drop("text"))
        )
    return marked.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )


def without_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, one for each text and ``doc_id``, with all their columns."""
    kept = duplicate_groups(docs).filter("kept").select("doc_id", "digest")
    return rows_of(docs, kept, sha256(one_space(F.col("text"))), once=True)
