"""Near duplicates by SimHash: documents whose 64-bit fingerprints differ in few bits.

Candidate pairs come from anchor points. The first 46 bits of a fingerprint are
two words of 23 bits, and each is near exactly one code word of the perfect
binary Golay code: at most 3 bits away. The two nearest code words are the
fingerprint's home anchor. A fingerprint within 2 bits of another lies within
the covering radius plus 2 of the other's home anchor; so every fingerprint is
copied to all anchors in that reach and compared there with those at home.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import components, rows_of, text_hash, written

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
GOLAY_BITS, GOLAY_CHECK_BITS, GOLAY_RADIUS = 23, 11, 3
GOLAY_GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
COUNTED_AT_ONCE = 1 << 18


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text: per bit, the majority over the hashes of its word shingles.

    Repeated shingles count each time. A text shorter than a shingle is one
    shingle; a text without words has the fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))) or [b" ".join(words)]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), shingles), np.uint64, len(shingles))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), COUNTED_AT_ONCE):
        some = hashes[i : i + COUNTED_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(some, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint, text_hash`` of every row; the 64 bits are held in a signed long."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((simhash(t.as_py(), shingle_words) for t in batch["text"]), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(found.view(np.int64)), batch["text_hash"]], ["doc_id", "fingerprint", "text_hash"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.col("text").cast("string"), text_hash().alias("text_hash"))
    return rows.mapInArrow(hashed, f"doc_id {kind}, fingerprint long, text_hash long")


@cache
def golay_cosets(reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Syndromes by unit bit; per syndrome, the differences to code words within ``reach`` and their weights.

    The difference of least weight comes first. Rows are padded with weight 99.
    """
    unit = np.zeros(GOLAY_BITS, np.int64)
    for i in range(GOLAY_BITS):
        rest = 1 << i
        for top in range(GOLAY_BITS - 1, GOLAY_CHECK_BITS - 1, -1):
            if rest >> top & 1:
                rest ^= GOLAY_GENERATOR << (top - GOLAY_CHECK_BITS)
        unit[i] = rest
    cosets: list[list[tuple[int, int]]] = [[] for _ in range(1 << GOLAY_CHECK_BITS)]
    for weight in range(reach + 1):
        for bits in combinations(range(GOLAY_BITS), weight):
            cosets[int(np.bitwise_xor.reduce(unit[list(bits)], initial=0))].append((sum(1 << b for b in bits), weight))
    width = max(map(len, cosets))
    padded = np.array([c + [(0, 99)] * (width - len(c)) for c in cosets], np.int64)
    return unit, padded[:, :, 0], padded[:, :, 1]


def anchors(prints: np.ndarray, max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each copy of a fingerprint: its index in ``prints``, the anchor, and whether that is its home."""
    unit, differences, weights = golay_cosets(GOLAY_RADIUS + max_bits)
    halves, reached = [], []
    for shift in (0, GOLAY_BITS):
        half = (prints >> np.uint64(shift)).astype(np.int64) & ((1 << GOLAY_BITS) - 1)
        syndrome = np.zeros(len(half), np.int64)
        for i in range(GOLAY_BITS):
            syndrome ^= np.where(half >> i & 1, unit[i], 0)
        halves.append(half[:, None] ^ differences[syndrome])
        reached.append(weights[syndrome])
    near = reached[0][:, :, None] + reached[1][:, None, :] <= 2 * GOLAY_RADIUS + max_bits
    row, first, second = np.nonzero(near)
    return row, halves[0][row, first] | halves[1][row, second] << GOLAY_BITS, (first == 0) & (second == 0)


def linked_at_anchor(prints: np.ndarray, at_home: np.ndarray, max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the fingerprints of one anchor as all pairs with one at home would, but fewer than fingerprints."""
    group = np.arange(len(prints))
    for one in prints[at_home]:
        near = group[np.bitwise_count(prints ^ one) <= max_bits]
        if (least := near.min()) != near.max():
            group[np.isin(group, near)] = least
    moved = np.nonzero(group != np.arange(len(prints)))[0]
    return prints[moved], prints[group[moved]]


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that connect the distinct values of ``prints.fingerprint`` within ``max_bits``."""

    def copied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy(zero_copy_only=False)
            row, anchor, home = anchors(values.view(np.uint64), max_bits)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor), pa.array(values[row]), pa.array(home)], ["anchor", "fingerprint", "home"]
            )

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)]
        for batch in _with_end(batches):
            if batch is not None:
                more = [batch[c].to_numpy(zero_copy_only=False) for c in ("anchor", "fingerprint", "home")]
                held = [np.concatenate(pair) for pair in zip(held, more)]
            starts = np.concatenate([[0], np.nonzero(np.diff(held[0]))[0] + 1, [len(held[0])]])
            whole = starts if batch is None else starts[:-1]  # the last anchor may go on in the next batch
            found = []
            homes = np.concatenate([[0], np.cumsum(held[2])])
            busy = (np.diff(whole) > 1) & (np.diff(homes[whole]) > 0)
            for i in np.nonzero(busy)[0]:
                span = slice(whole[i], whole[i + 1])
                found.append(linked_at_anchor(held[1][span].view(np.uint64), held[2][span], max_bits))
            if found:
                a, b = (np.concatenate(side).view(np.int64) for side in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
            held = [column[whole[-1] :] for column in held]

    distinct = prints.select("fingerprint").distinct()
    copies = distinct.mapInArrow(copied, "anchor long, fingerprint long, home boolean")
    return copies.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compared, "a long, b long")


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, fingerprint, component_id, component, text_hash``.

    ``component_id`` is the smallest ``doc_id`` that links reach, null if all
    are; ``component``, a fingerprint, tells such groups apart. Null texts
    count as empty; empty texts share the fingerprint zero and so one group.
    """
    prints = written(fingerprints(docs, shingle_words), "fingerprints")
    groups = components(fingerprint_links(prints, max_bits))
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    joined = firsts.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    joined = written(joined, "fingerprint_groups")
    smallest = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_print = joined.join(smallest, "component").select("fingerprint", "component_id", "component")
    return prints.join(of_print, "fingerprint").select("doc_id", "fingerprint", "component_id", "component", "text_hash")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, the one with the smallest ``doc_id``."""
    groups = near_duplicate_groups(docs)
    first = groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("component", "doc_id").agg(F.min("text_hash").alias("text_hash"))
    return rows_of(docs, first.select("doc_id", "text_hash"), once=True)
