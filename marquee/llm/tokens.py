"""Byte-level BPE: encode each distinct word once, and decode ids through their pieces.

Documents are cut into words in blocks. A block holds its distinct words once
and its documents as word numbers. The words of all blocks are dealt by hash, so
that every block's copy of a word meets in one task, which encodes it once. The
ids go back to the block and take the words' positions. Frequent words cost one
row per block, not one per occurrence.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import Tokenizer

from marquee.llm.blocks import Numbers, bucketed, packed, unpacked

#: How a byte-level tokenizer cuts text into words, given its letters and numbers.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{number}+| ?[^\s{letter}{number}]+|\s+(?!\S)|\s+"""
#: No letter or number before this point is newer than the tokenizers library's Unicode tables.
SETTLED = "\u0530"
BLOCK_CHARS = 1 << 23
#: Shares of the distinct words: at least so many, and more where one would get more words than this.
LEAST_SHARES, SHARE_WORDS = 256, 1 << 19
KNOWN_WORDS = 1 << 21
DECODED_ROWS = 512
SHARES_AT_ONCE = 32
VOCABULARY_FILE = "byte_bpe_50k.json"


@dataclass
class Splitter:
    """Cuts texts into words as the tokenizer does before it merges bytes."""

    special: str
    newer: str

    @classmethod
    def of(cls, tokenizer: str) -> Splitter:
        """``newer`` has the letters and numbers that the tokenizer's older tables take for symbols."""
        cut = Tokenizer.from_str(tokenizer).pre_tokenizer.pre_tokenize_str
        special = "|".join(regex.escape(t["content"]) for t in json.loads(tokenizer)["added_tokens"])
        known = regex.compile(r"[\p{L}\p{N}]")
        every = map(chr, range(ord(SETTLED), 0x110000))
        return cls(special, "".join(c for c in every if known.match(c) and len(cut("!" + c)) == 1))

    def __post_init__(self) -> None:
        self._special = regex.compile(f"({self.special})") if self.special else None
        self._late = regex.compile(f"[{SETTLED}-\U0010ffff]")
        self._common = regex.compile(WORDS.replace("{letter}", r"\p{L}").replace("{number}", r"\p{N}"))
        less = f"--[{self.newer}]" if self.newer else ""
        exact = WORDS.replace("{letter}", rf"[\p{{L}}{less}]").replace("{number}", rf"[\p{{N}}{less}]")
        self._exact = regex.compile(exact, regex.V1)

    def words(self, text: str) -> list[str]:
        if self._special is None or not self._special.search(text):
            return (self._exact if self._late.search(text) else self._common).findall(text)
        parts = self._special.split(text)
        return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else self.words(part))]


def _blocks(docs: DataFrame, splitter: Splitter) -> DataFrame:
    """``block, doc_ids, lengths, positions, words``: documents as numbers of their block's words."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, made = TaskContext.get().partitionId(), 0
        ids, found, numbers, size = [], [], Numbers(), 0

        def block() -> pa.RecordBatch:
            lengths = [len(f) for f in found]
            positions = np.concatenate(found) if found else np.empty(0, np.uint32)
            row = [task << 32 | made, ids, lengths, packed(positions), list(numbers)]
            return pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, schema)], schema=schema)

        schema = None
        for batch in batches:
            schema = pa.schema(
                [("block", pa.int64()), ("doc_ids", pa.list_(batch["doc_id"].type)), ("lengths", pa.list_(pa.int32())),
                 ("positions", pa.binary()), ("words", pa.list_(pa.string()))]
            )
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                text = text.as_py() or ""
                words = splitter.words(text)
                ids.append(doc_id.as_py())
                found.append(np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words)))
                size += len(text)
                if size >= BLOCK_CHARS:
                    yield block()
                    ids, found, numbers, size, made = [], [], Numbers(), 0, made + 1
        if ids:
            yield block()

    return docs.select("doc_id", "text").mapInArrow(
        cut, f"block long, doc_ids array<{kind}>, lengths array<int>, positions binary, words array<string>"
    )


def _encoded_words(blocks: DataFrame, tokenizer: str) -> DataFrame:
    """``block, places, ids``: packed ids of each block's words, in shares that hold the same words of all blocks."""
    count = max(LEAST_SHARES, (blocks.agg(F.sum(F.size("words"))).first()[0] or 0) // SHARE_WORDS)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, words in zip(batch["block"], batch["words"]):
                words = [w.encode() for w in words.values.to_pylist()]
                shares = np.fromiter(map(zlib.crc32, words), np.uint32, len(words)) % count
                order = np.argsort(shares, kind="stable")
                ends = np.cumsum(np.bincount(shares, minlength=count))
                places = np.split(order, ends[:-1])
                used = [s for s in range(count) if len(places[s])]
                held = [[words[i] for i in places[s]] for s in used]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(used, pa.int32()), pa.array([block.as_py()] * len(used), pa.int64()),
                     pa.array([packed(places[s]) for s in used], pa.binary()), pa.array(map(len, held), pa.int32()),
                     pa.array([packed(np.fromiter(map(len, h), np.uint32, len(h))) for h in held], pa.binary()),
                     pa.array([sum(map(len, h)) for h in held], pa.int64()),
                     pa.array([pa.compress(b"".join(h), "zstd", asbytes=True) for h in held], pa.binary())],
                    ["share", "block", "places", "n", "sizes", "size", "words"],
                )

    def words_of(row: dict) -> list[str]:
        text = pa.decompress(row["words"], row["size"], "zstd", asbytes=True) if row["size"] else b""
        ends = np.cumsum(unpacked(row["sizes"], row["n"]), dtype=np.int64).tolist()
        return [text[a:b].decode() for a, b in zip([0, *ends], ends)]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        bpe, known = Tokenizer.from_str(tokenizer), {}
        bpe.no_truncation()
        bpe.no_padding()
        for batch in (b.slice(i, SHARES_AT_ONCE) for b in batches for i in range(0, len(b), SHARES_AT_ONCE)):
            rows, shares = [], [words_of(row) for row in batch.select(["n", "sizes", "size", "words"]).to_pylist()]
            if len(known) > KNOWN_WORDS:
                known.clear()
            fresh = list({w for words in shares for w in words if w not in known})
            known.update(zip(fresh, (e.ids for e in bpe.encode_batch_fast(fresh, add_special_tokens=False))))
            for words in shares:
                ids = [known[w] for w in words]
                lengths = np.fromiter(map(len, ids), np.uint32, len(ids))
                flat = np.fromiter((i for word in ids for i in word), np.uint32, int(lengths.sum()))
                rows.append((len(ids), packed(lengths), len(flat), packed(flat)))
            n_words, lengths, n_ids, ids = zip(*rows) if rows else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch["block"], batch["places"], pa.array(n_words, pa.int32()), pa.array(lengths, pa.binary()),
                 pa.array(n_ids, pa.int32()), pa.array(ids, pa.binary())],
                ["block", "places", "n_words", "lengths", "n_ids", "ids"],
            )

    shares = blocks.select("block", "words").mapInArrow(dealt, "share int, block long, places binary, n int, sizes binary, size long, words binary")
    return shares.repartition("share").mapInArrow(
        encoded, "block long, places binary, n_words int, lengths binary, n_ids int, ids binary"
    )


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, ids``: the token ids of each text, as the tokenizer gives for the text alone.

    Null counts as empty. Special tokens written in a text become their ids;
    none are added. The blocks are written once, bucketed by block, so later
    steps agree on them when a task runs again, and ids come to them without a
    shuffle of the documents.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    kind = docs.schema["doc_id"].dataType.simpleString()
    blocks = bucketed(_blocks(docs, Splitter.of(tokenizer)), "block", "token_blocks")

    def put_back(documents: pa.Table, words: pa.Table) -> pa.Table:
        parts = [
            (unpacked(r["places"], r["n_words"]), unpacked(r["lengths"], r["n_words"]), unpacked(r["ids"], r["n_ids"]))
            for r in words.to_pylist()
        ]
        places, lengths, ids = (np.concatenate(p) for p in zip(*parts)) if parts else [np.empty(0, np.uint32)] * 3
        as_dealt = pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)).astype(np.int32), ids.astype(np.int32))
        by_number = as_dealt.take(pa.array(np.argsort(places)))
        row = documents.to_pylist()[0]
        ends = np.append(0, np.cumsum(row["lengths"], dtype=np.int64))
        tokens = by_number.take(pa.array(unpacked(row["positions"], int(ends[-1]))))
        starts = tokens.offsets.to_numpy()[ends] if len(tokens) else np.zeros(len(ends), np.int32)
        return pa.table(
            [pa.array(row["doc_ids"], documents["doc_ids"].type.value_type), pa.ListArray.from_arrays(starts, tokens.values)],
            ["doc_id", "ids"],
        )

    return (
        blocks.drop("words").groupBy("block").cogroup(_encoded_words(blocks, tokenizer).groupBy("block"))
        .applyInArrow(put_back, f"doc_id {kind}, ids array<int>")
    )


def pieces(tokenizer_file: str) -> pa.Array:
    """The bytes of each token id.

    Vocabularies write bytes as characters: printable Latin-1 ones as
    themselves, the others in order from U+0100.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = json.load(file)
    same = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(b): b for b in same} | {chr(0x100 + i): b for i, b in enumerate(sorted({*range(256)} - {*same}))}
    by_id = {i: bytes(byte[c] for c in token) for token, i in vocabulary["model"]["vocab"].items()}
    by_id |= {t["id"]: t["content"].encode() for t in vocabulary["added_tokens"]}
    return pa.array([by_id.get(i, b"") for i in range(max(by_id) + 1)], pa.binary())


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``text``: the pieces of each row's ``ids``, joined. Bytes that are no UTF-8 become U+FFFD.

    The pieces are the small side of the join: as many as the vocabulary has.
    """
    by_id = encoded.sparkSession.sparkContext.broadcast(pieces(tokenizer_file))

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        large = by_id.value.cast(pa.large_binary())
        for whole in batches:
            for batch in (whole.slice(i, DECODED_ROWS) for i in range(0, len(whole), DECODED_ROWS)):
                ids = batch["ids"]
                starts = pc.subtract(pc.cast(ids.offsets, pa.int64()), ids.offsets[0].as_py())
                texts = pc.binary_join(pa.LargeListArray.from_arrays(starts, large.take(ids.flatten())), pa.scalar(b"", pa.large_binary()))
                try:
                    texts = texts.cast(pa.string())
                except pa.ArrowInvalid:
                    texts = pa.array([t.as_py().decode(errors="replace") for t in texts], pa.string())
                yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "text"])

    return encoded.mapInArrow(joined, StructType([*encoded.schema.fields, StructField("text", StringType())]))
