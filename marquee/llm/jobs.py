"""Corpus jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import exact_duplicates, languages, mixing, near_duplicates, nearest, personal_data, quality, shards, tokens, web_archive
from marquee.session import output_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder``, or else in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], tokens.VOCABULARY_FILE)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text that they decode to, as digests."""
    vocabulary = tokenizer_file()
    decoded = tokens.decode(tokens.encode(table(spark, folder, "documents"), vocabulary), vocabulary)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    return mixing.mixed(table(spark, folder, "documents")).drop("text_hash")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, perplexity and verdict of the quality rules for every document."""
    return quality.quality(table(spark, folder, "documents")).drop("text_hash")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    groups = near_duplicates.near_duplicate_groups(table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def exact_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Group of equal texts of every document, and which one stays."""
    return exact_duplicates.duplicate_groups(table(spark, folder, "documents")).withColumnRenamed("digest", "text_sha256")


def shard_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and the place in it of every document, for 16 shards of near-equal bytes."""
    return shards.balanced_shards(table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; one fifth of the documents, by hash of the id, is never learned from."""
    docs = table(spark, folder, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    tagger = languages.fit(languages.passages(docs.filter(~held_out)))
    return languages.identify(docs, tagger).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as it reads back from the web archives that all pages were written to."""
    archive = output_path(spark, "web_archive")
    files = web_archive.write_archives(table(spark, folder, "pages"), archive)
    records = web_archive.read_archives(spark, files, archive)
    page = lambda name: F.regexp_extract(name, r"^<urn:x-page:(-?\d+)>$", 1).try_cast("long")
    return records.select(
        page("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"),
    )


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many spans of each kind of personal data every document has, and where."""
    found = personal_data.personal_data(table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["base"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in personal_data.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed("spans").alias("spans"))


def nearest_report(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the largest inner products for every fiftieth vector, by id."""
    vectors = nearest.whole_vectors(table(spark, folder, "embeddings"), "embedding")
    return nearest.top_products(vectors, vectors.filter("vec_id % 50 = 0"))
