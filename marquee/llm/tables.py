"""Small shared steps: written intermediate tables, gapless numbering, connected components, digests in order."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import output_path

NUMBERING_BANDS = 256
DIGESTS_AT_ONCE = 10_000


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared work folder and read it back.

    Cuts the lineage like a checkpoint, but compressed and with columns that
    later steps can skip.
    """
    spark = df.sparkSession
    path = output_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_hash() -> Column:
    """With the ``doc_id`` it names a document, even where ids are missing or repeated. Null counts as empty."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def rows_of(docs: DataFrame, keys: DataFrame, mark: Column | None = None, once: bool = False) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` (null included) and text are in ``keys (doc_id, mark)``.

    ``mark`` is computed from a row of ``docs``, the hash of its text if not
    given. With ``once``, one row stays of those that are alike in both. Both
    are one key, whose missing ids are equal, so that this needs no further shuffle.
    """
    wanted = keys.toDF("_id", "_mark").select(F.struct("_id", "_mark").alias("_key"))
    key = F.struct(docs["doc_id"].alias("_id"), (text_hash() if mark is None else mark).alias("_mark"))
    found = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), key.alias("_key")).join(wanted, "_key", "left_semi")
    return (found.dropDuplicates(["_key"]) if once else found).select("row.*")


def numbered(df: DataFrame, by: Sequence[str], order: Column, out: str) -> DataFrame:
    """Add ``out``: a gapless number from 0 within each group of ``by``, in a seeded random order.

    ``order`` must tell the rows of a group apart; ``by`` must not be null. A
    group is cut into bands by the hash of ``order``, and only bands are
    sorted, so a group that holds most rows still spreads over many tasks.
    ``df`` is read twice and should be a written table.
    """
    by = list(by)
    banded = df.withColumn("_order", order).withColumn("_band", F.pmod(F.xxhash64("_order"), F.lit(NUMBERING_BANDS)))
    sizes = banded.groupBy(*by, "_band").agg(F.count("*").alias("_rows"))
    earlier = Window.partitionBy(*by).orderBy("_band").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*by, "_band", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy(*by, "_band").orderBy(F.xxhash64("_order"), "_order")
    return (
        banded.withColumn("_row", F.row_number().over(within))
        .join(starts, [*by, "_band"])
        .withColumn(out, F.col("_start") + F.col("_row") - 1)
        .drop("_order", "_band", "_row", "_start")
    )


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links (a, b)``: one row ``(node, component)`` per linked node.

    ``component`` is the smallest node of the component. Alternates two steps
    until nothing changes: every larger neighbour of a node is linked to the
    smallest one, then every smaller neighbour is. A component ends as a star,
    after a number of rounds that grows with the logarithm of its width.
    """
    links = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = written(links, "links"), None
    while (now := _fingerprint(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        links = written(small.filter("a <> b").distinct(), "links")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.pmod(F.xxhash64("b", "a"), F.lit(1 << 20)))).first())


def digests(lines: DataFrame, key: str, order: Sequence[str], line: str) -> DataFrame:
    """``(key, sha256)``: the digest of the lines of each key in the given order, with line breaks between them.

    Each task hashes sorted lines one by one, so a key may have more than fit into memory.
    """
    schema = lines.select(key, F.lit("").alias("sha256")).schema

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, found, digest = [], [], None
        for batch in batches:
            for k, text in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                if digest is None or k != keys[-1]:
                    if digest is not None:
                        found.append(digest.hexdigest())
                    keys.append(k)
                    digest = hashlib.sha256(text.encode())
                else:
                    digest.update(b"\n" + text.encode())
            if len(found) > DIGESTS_AT_ONCE:
                yield pa.RecordBatch.from_arrays([pa.array(keys[:-1], batch[0].type), pa.array(found)], [key, "sha256"])
                keys, found = keys[-1:], []
        if digest is not None:
            found.append(digest.hexdigest())
            yield pa.RecordBatch.from_arrays([pa.array(keys, batch[0].type), pa.array(found)], [key, "sha256"])

    dealt = lines.repartition(key).sortWithinPartitions(key, *order)
    return dealt.select(key, line).mapInArrow(hashed, schema)
