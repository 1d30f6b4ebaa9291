"""Quality rules: counts of words, symbols and repeats, and the perplexity of an n-gram model.

The model is interpolated, with the discounts of modified Kneser-Ney. A word
is expected after the word before it, as often as the two are neighbours in the
corpus; where they rarely are, by its own frequency. A word that is rare or new is
spelt: four characters at a time, counted once for each distinct word. Only the
spelling model is sent to every task; its characters are folded to 64 symbols,
which bounds it at 64^4 n-grams.

Word counts never meet in one place. Documents are cut into blocks that hold
each of their words once, sorted by hash. A range of hashes is one share of the
model; it counts its words over all blocks and answers each block. Pairs of
neighbours are counted first, in the same way but as hashes, so that the pairs
of a frequent word spread over all shares.

A text that occurs many times counts once, in the model and in the bands of
the languages, so that copies don't decide what is normal.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.blocks import Numbers, bucketed, packed, unpacked
from marquee.llm.tables import rows_of, written
from marquee.llm.tables import text_hash as hash_of_text

ORDER, SYMBOL_BITS = 4, 6
SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\r\x0b\x0c"
LEAST_WORDS, MOST_REPEATED_PERCENT = 50, 50
#: How far a long document's log perplexity may lie outside its language's middle half, in widths of that half,
#: and at least. Short documents vary more, and few documents tell less: at these numbers the band is 1.4 times as wide.
BAND_WIDTHS, LEAST_MARGIN = 2.5, 0.2
SHORT_WORDS, FEW_DOCUMENTS = 200, 100
BLOCK_CHARS = 1 << 23
#: Shares of the word counts: at least so many, and more where one would get more words than this.
LEAST_SHARES, SHARE_WORDS = 64, 1 << 19
#: Shares of the pair counts: more where one would get the pairs of more running words than this. With hashes of so many
#: bits, one in 100,000 of two billion pairs shares its hash with another.
SHARE_PAIRS, PAIR_BITS = 1 << 21, 48
#: What a block holds of its words, and how many counts each word has.
HELD, WORD_STATS = ("hashes", "rules", "positions", "words"), 4
#: Pairs that all texts together have less often tell little but that a text has a near copy; they count as never seen.
LEAST_PAIRS = 3

RULES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def symbol_table() -> np.ndarray:
    """The symbol of each code point: white space 0, letters a-z 1-26, digits 27, other ASCII 28-31, the rest 32-63."""
    points = np.arange(0x110000)
    table = 32 + points % 32
    table[:128] = 28 + points[:128] % 4
    table[[ord(c) for c in WHITE_SPACE]] = 0
    table[ord("0") : ord("9") + 1] = 27
    for first in "Aa":
        table[ord(first) : ord(first) + 26] = np.arange(1, 27)
    return table.astype(np.uint32)


def grams(texts: list[str], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the n-grams that end at each character of the texts, and where each text starts among them."""
    lengths = np.array([len(t) for t in texts], np.int64)
    joined = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
    symbols, starts = table[joined], np.cumsum(lengths) - lengths
    codes = symbols.copy()
    for back in range(1, ORDER):
        earlier = np.zeros_like(symbols)
        earlier[back:] = symbols[:-back] if back < len(symbols) else 0
        for i in range(back):  # a text begins as after white space
            at = (starts + i)[lengths > i]
            earlier[at] = 0
        codes |= earlier << np.uint32(SYMBOL_BITS * back)
    return codes, starts


@dataclass
class Level:
    """N-grams of one length, sorted by code, and the contexts that they continue."""

    codes: np.ndarray
    log_p: np.ndarray
    contexts: np.ndarray
    log_backoff: np.ndarray


def discounts(seen: list[int]) -> np.ndarray:
    """What a count of 0, 1, 2, and 3 or more loses, from how many n-grams occur once to four times."""
    seen = [max(1, n) for n in seen]
    y = seen[0] / (seen[0] + 2 * seen[1])
    return np.array([0.0] + [np.clip(n - (n + 1) * y * seen[n] / seen[n - 1], 0.1 * n, 0.9 * n) for n in (1, 2, 3)])


def kneser_ney(codes: np.ndarray, counts: np.ndarray) -> list[Level]:
    """Levels of length 1 to ``ORDER`` from the counts of the longest n-grams, sorted by code."""
    tables = [(codes, counts)]
    for length in range(ORDER - 1, 0, -1):  # shorter ones count the n-grams that they end
        tables.insert(0, np.unique(tables[0][0] & ((1 << SYMBOL_BITS * length) - 1), return_counts=True))
    levels: list[Level] = []
    for length, (codes, counts) in enumerate(tables, 1):
        off = discounts([int((counts == n).sum()) for n in (1, 2, 3, 4)])[np.minimum(counts, 3)]
        contexts, context = np.unique(codes >> SYMBOL_BITS, return_inverse=True)
        total = np.bincount(context, counts)
        backoff = np.bincount(context, off) / total
        if levels:
            shorter = np.exp(levels[-1].log_p[np.searchsorted(levels[-1].codes, codes & ((1 << SYMBOL_BITS * (length - 1)) - 1))])
        else:
            shorter = 1 / (1 << SYMBOL_BITS)
        p = (counts - off) / total[context] + backoff[context] * shorter
        levels.append(Level(codes, np.log(p), contexts, np.log(backoff)))
    return levels


def log_probabilities(levels: list[Level], codes: np.ndarray) -> np.ndarray:
    """The log probability of the last character of each n-gram, given those before it."""
    found, left = np.zeros(len(codes)), np.arange(len(codes))
    for length in range(ORDER, 0, -1):
        level, now = levels[length - 1], codes[left] & ((1 << SYMBOL_BITS * length) - 1)
        at = np.minimum(np.searchsorted(level.codes, now), len(level.codes) - 1)
        hit = level.codes[at] == now
        found[left[hit]] += level.log_p[at[hit]]
        left, context = left[~hit], now[~hit] >> SYMBOL_BITS
        if not len(left):
            return found
        at = np.minimum(np.searchsorted(level.contexts, context), len(level.contexts) - 1)
        found[left] += np.where(level.contexts[at] == context, level.log_backoff[at], 0)
    found[left] -= np.log(1 << SYMBOL_BITS)
    return found


@dataclass
class Model:
    """The spelling model, how much of their counts frequent words lose to it, and pairs of words to single ones."""

    spelling: list[Level]
    words: int
    off: np.ndarray
    spelt: float
    pair_off: np.ndarray

    def log_probabilities(self, words: list[bytes], counts: np.ndarray) -> np.ndarray:
        """The log probability of each word, whose count in the corpus leaves out the occurrence that is scored."""
        texts = [w.decode() + " " for w in words]
        codes, starts = grams(texts, symbol_table())
        spelt = np.add.reduceat(log_probabilities(self.spelling, codes), starts) if texts else np.empty(0)
        others = counts - 1
        seen = (others - self.off[np.minimum(others, 3)]) / self.words
        return np.logaddexp(np.log(np.maximum(seen, 1e-300)), np.log(self.spelt) + spelt)

    def after(self, alone: np.ndarray, stats: np.ndarray, block: Block, total: np.ndarray) -> np.ndarray:
        """The log probability of the second word of each pair after the first, again without the occurrence that is scored.

        ``alone`` has those of single words, ``stats`` their counts, ``total`` the counts of the pairs.
        """
        off, others = self.pair_off[3], np.where(total > LEAST_PAIRS, total - 1, 0)
        room = (stats[0] - stats[1])[block.first] - 1
        kinds = stats[2][block.first] - (total > 0) + (others > 0)
        lost = room - (stats[3][block.first] - total + others) + off * kinds
        seen = np.where(others > 0, others - off, 0) / np.maximum(room, 1)
        single = np.where(room > 0, np.maximum(lost, 1e-9) / np.maximum(room, 1), 1.0)
        return np.logaddexp(np.log(np.maximum(seen, 1e-300)), np.log(single) + alone[block.second])


def rule_counts(text: str, numbers: Numbers) -> tuple[list[int], np.ndarray]:
    """Words, characters in words, symbols, repeated lines, and words within repeated runs of three; and the words' numbers."""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    word = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    repeated = 0
    if len(words) > 3:
        pair = np.unique(word[:-1] * len(numbers) + word[1:], return_inverse=True)[1]
        _, which, times = np.unique(pair[:-1] * len(numbers) + word[2:], return_inverse=True, return_counts=True)
        twice, within = times[which] > 1, np.zeros(len(words), bool)
        for i in range(3):
            within[i : len(words) - 2 + i] |= twice
        repeated = int(within.sum())
    counts = [
        len(words), len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)), repeated,
    ]
    return counts, word


def word_blocks(docs: DataFrame) -> DataFrame:
    """``block, doc_ids, hashes, langs, rules, positions, words, distinct, running``: documents as numbers of their block's words.

    ``rules`` has the five counts of each document in turn. ``words`` are in
    the order of their hashes.
    """
    kinds = {c: docs.schema[c].dataType.simpleString() for c in ("doc_id", "lang")}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, made, schema = TaskContext.get().partitionId(), 0, None
        ids, hashes, langs, rules, found, numbers, size = [], [], [], [], [], Numbers(), 0

        def block() -> pa.RecordBatch:
            words = list(numbers)
            order = np.argsort(np.fromiter(map(zlib.crc32, words), np.uint32, len(words)), kind="stable")
            place = np.empty(len(words), np.int64)
            place[order] = np.arange(len(words))
            positions = place[np.concatenate(found)]
            row = [task << 32 | made, ids, hashes, langs, rules, packed(positions), [words[i] for i in order], len(words), len(positions)]
            return pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, schema)], schema=schema)

        for batch in batches:
            schema = pa.schema(
                [("block", pa.int64()), ("doc_ids", pa.list_(batch["doc_id"].type)), ("hashes", pa.list_(pa.int64())), ("langs", pa.list_(batch["lang"].type)),
                 ("rules", pa.list_(pa.int64())), ("positions", pa.binary()), ("words", pa.list_(pa.binary())),
                 ("distinct", pa.int64()), ("running", pa.int64())]
            )
            for doc_id, text_hash, lang, text in zip(*(batch[c] for c in ("doc_id", "text_hash", "lang", "text"))):
                text = text.as_py() or ""
                counts, word = rule_counts(text, numbers)
                ids.append(doc_id.as_py())
                hashes.append(text_hash.as_py())
                langs.append(lang.as_py())
                rules += counts
                found.append(word)
                size += len(text)
                if size >= BLOCK_CHARS:
                    yield block()
                    ids, hashes, langs, rules, found, numbers, size, made = [], [], [], [], [], Numbers(), 0, made + 1
        if ids:
            yield block()

    return docs.select("doc_id", "lang", "text", hash_of_text().alias("text_hash")).mapInArrow(
        cut, f"block long, doc_ids array<{kinds['doc_id']}>, hashes array<long>, langs array<{kinds['lang']}>, rules array<long>, "
        "positions binary, words array<binary>, distinct long, running long",
    )


def copies(blocks: DataFrame) -> DataFrame:
    """``block, copied``: the hashes of a block's texts that an earlier block has too, where there are any."""
    held = blocks.select("block", F.explode(F.array_distinct("hashes")).alias("text_hash")).groupBy("text_hash").agg(F.sort_array(F.collect_list("block")).alias("held"))
    later = held.filter(F.size("held") > 1).select("text_hash", F.explode(F.slice("held", 2, F.size("held"))).alias("block"))
    return later.groupBy("block").agg(F.collect_list("text_hash").alias("copied"))


def first_copies(hashes: np.ndarray, copied: list[int] | None) -> np.ndarray:
    """Which documents of a block are the first of their text in all blocks."""
    first = np.zeros(len(hashes), bool)
    first[np.unique(hashes, return_index=True)[1]] = True
    return first & ~np.isin(hashes, np.array(copied or [], np.int64))


class Block:
    """The running words of a block's documents, and the distinct pairs of neighbours among them."""

    def __init__(self, hashes: np.ndarray, rules: np.ndarray, positions: bytes, words: list[bytes]) -> None:
        self.hashes, self.words, self.rules = hashes, words, rules.reshape(len(hashes), -1)
        self.n = self.rules[:, 0]
        self.running = unpacked(positions, int(self.n.sum()))
        self.follows = np.ones(len(self.running), bool)
        self.follows[(np.cumsum(self.n) - self.n)[self.n > 0]] = False
        after = np.flatnonzero(self.follows)
        pairs, pair = np.unique(self.running[after - 1].astype(np.int64) << 32 | self.running[after], return_inverse=True)
        self.pair = pair.astype(np.int32)
        self.first, self.second = pairs >> 32, pairs & 0xFFFFFFFF

    def pair_keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the pairs in order, and which pair each belongs to."""
        words = hash_array(np.array([*self.words, None], object)[:-1], categorize=False)
        keys = (words[self.first] * np.uint64(3) + words[self.second] >> np.uint64(64 - PAIR_BITS)).astype(np.int64)
        order = np.argsort(keys, kind="stable")
        return keys[order], order

    def pair_answers(self, answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """How often each pair occurs in all blocks, and whether it is this block that counts it as one pair."""
        found, (_, order) = np.empty(len(self.first), np.int64), self.pair_keys()
        found[order] = answered(answers, 1)[0]
        return found >> 1, found & 1 == 1

    def counted(self, copied: list[int] | None) -> np.ndarray:
        """Which running words are in the first document of their text."""
        return np.repeat(first_copies(self.hashes, copied), self.n)


def block_of(hashes: pa.Scalar, rules: pa.Scalar, positions: pa.Scalar, words: pa.Scalar) -> Block:
    return Block(hashes.values.to_numpy(), rules.values.to_numpy(), positions.as_py(), words.values.to_pylist())


def answered(answers: pa.Table, rows: int) -> np.ndarray:
    """What all shares answered to one block, in ``rows`` rows of numbers."""
    parts = [unpacked(a["answer"], rows * a["n"], 8).reshape(rows, -1) for a in answers.sort_by("share").select(["n", "answer"]).to_pylist()]
    return np.concatenate([np.empty((rows, 0), np.int64), *parts], axis=1).astype(np.int64)


def spans_of(share: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """The shares among sorted ones, and where each lies."""
    used, starts = np.unique(share, return_index=True)
    return used, [slice(*span) for span in zip(starts, np.append(starts[1:], len(share)))]


def pair_counts(blocks: DataFrame) -> DataFrame:
    """``block, share, n, answer``: how often each pair of neighbours in a block occurs in the distinct texts of all blocks.

    An answer is twice the count, and one more in the one block that counts
    the pair as a kind; for pairs rarer than ``LEAST_PAIRS`` it is zero. A row per share without a block has in ``spread`` how
    many pairs occur once to four times.
    """
    shares = max(LEAST_SHARES, (blocks.agg(F.sum("running")).first()[0] or 0) // SHARE_PAIRS)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, copied, *held in zip(*(batch[c] for c in ("block", "copied", *HELD))):
                block = block_of(*held)
                keys, order = block.pair_keys()
                times = np.bincount(block.pair[block.counted(copied.as_py())[block.follows]], minlength=len(order))[order]
                used, spans = spans_of(keys * shares >> PAIR_BITS)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(used, pa.int32()), pa.array([number.as_py()] * len(used), pa.int64()), pa.array([s.stop - s.start for s in spans], pa.int32()),
                     pa.array([packed(np.diff(keys[s], prepend=0), 8) for s in spans], pa.binary()), pa.array([packed(times[s]) for s in spans], pa.binary())],
                    ["share", "block", "n", "keys", "times"],
                )

    def counted(asked: pa.Table) -> pa.Table:
        rows = asked.select(["n", "keys", "times"]).to_pylist()
        keys = np.concatenate([np.cumsum(unpacked(r["keys"], r["n"], 8).astype(np.int64)) for r in rows])
        _, first, which = np.unique(keys, return_index=True, return_inverse=True)
        totals = np.bincount(which, np.concatenate([unpacked(r["times"], r["n"]) for r in rows])).astype(np.int64)
        answer = 2 * np.where(totals < LEAST_PAIRS, 0, totals)[which]
        answer[first] += totals >= LEAST_PAIRS
        parts = np.split(answer, np.cumsum(asked["n"].to_numpy())[:-1])
        n, spread = len(rows), np.bincount(np.minimum(totals, 5), minlength=6)[1:5]
        return pa.table({
            "block": pa.array([*asked["block"].to_pylist(), None], pa.int64()), "share": pa.array([asked["share"][0].as_py()] * (n + 1), pa.int32()),
            "n": pa.array([*asked["n"].to_pylist(), 0], pa.int32()), "answer": pa.array([*(packed(a, 8) for a in parts), None], pa.binary()),
            "spread": pa.array([None] * n + [spread], pa.list_(pa.int64())),
        })

    asked = blocks.select("block", "copied", *HELD).mapInArrow(dealt, "share int, block long, n int, keys binary, times binary")
    return asked.groupBy("share").applyInArrow(counted, "block long, share int, n int, answer binary, spread array<long>")


def word_counts(blocks: DataFrame, pairs: DataFrame) -> DataFrame:
    """``block, share, n, answer``: the counts of each word of a block in the distinct texts of all blocks, share by share.

    They are how often it occurs, how often it ends a text, how many pairs
    that aren't rare it begins, and how often these occur.
    One more row per share, without a block, sums it up: ``spread`` has how
    many words occur once, twice, three and four times and more often, and
    all occurrences; ``grams`` and ``times`` count the n-grams that spell its words.
    """
    shares = max(LEAST_SHARES, (blocks.agg(F.sum("distinct")).first()[0] or 0) // SHARE_WORDS)

    def dealt(documents: pa.Table, answers: pa.Table) -> pa.Table:
        block = block_of(*(documents[c][0] for c in HELD))
        words = block.words
        counts, (total, own) = block.counted(documents["copied"][0].as_py()), block.pair_answers(answers)
        last = np.append(~block.follows[1:], True)[: len(counts)]
        begins = block.first[own]
        sums = (np.bincount(at, minlength=len(words)) for at in (block.running[counts], block.running[counts & last], begins))
        stats = np.array([*sums, np.bincount(begins, total[own], len(words))]).astype(np.int64)
        used, spans = spans_of(np.fromiter(map(zlib.crc32, words), np.int64, len(words)) * shares >> 32)
        joined = [b" ".join(words[span]) for span in spans]
        return pa.table(
            [pa.array(used, pa.int32()), pa.array([documents["block"][0].as_py()] * len(used), pa.int64()),
             pa.array([span.stop - span.start for span in spans], pa.int32()), pa.array(map(len, joined), pa.int64()),
             pa.array([pa.compress(j, "zstd", asbytes=True) for j in joined], pa.binary()),
             pa.array([packed(stats[:, span].ravel()) for span in spans], pa.binary())],
            ["share", "block", "n", "size", "words", "stats"],
        )

    def counted(asked: pa.Table) -> pa.Table:
        numbers, which, each = Numbers(), [], []
        for row in asked.select(["n", "size", "words", "stats"]).to_pylist():
            words = pa.decompress(row["words"], row["size"], "zstd", asbytes=True).split(b" ")
            which.append(np.fromiter(map(numbers.__getitem__, words), np.int64, row["n"]))
            each.append(unpacked(row["stats"], WORD_STATS * row["n"]).reshape(WORD_STATS, -1))
        at, each = np.concatenate(which), np.concatenate(each, axis=1)
        sums = np.array([np.bincount(at, row) for row in each]).astype(np.int64)
        codes, times = np.unique(grams([w.decode() + " " for w in numbers], symbol_table())[0], return_counts=True)
        spread = [*np.bincount(np.minimum(sums[0], 5), minlength=6)[1:], sums[0].sum()]
        n, share = len(asked), asked["share"][0].as_py()
        return pa.table({
            "block": pa.array([*asked["block"].to_pylist(), None], pa.int64()), "share": pa.array([share] * (n + 1), pa.int32()),
            "n": pa.array([*asked["n"].to_pylist(), 0], pa.int32()), "answer": pa.array([*(packed(sums[:, w].ravel(), 8) for w in which), None], pa.binary()),
            "spread": pa.array([None] * n + [spread], pa.list_(pa.int64())),
            "grams": pa.array([None] * n + [codes.astype(np.int32)], pa.list_(pa.int32())), "times": pa.array([None] * n + [times], pa.list_(pa.int64())),
        })

    answers = pairs.filter("block is not null").select("block", "share", "n", "answer")
    return (
        blocks.filter("distinct > 0").select("block", "copied", *HELD).groupBy("block").cogroup(answers.groupBy("block"))
        .applyInArrow(dealt, "share int, block long, n int, size long, words binary, stats binary").groupBy("share")
        .applyInArrow(counted, "block long, share int, n int, answer binary, spread array<long>, grams array<int>, times array<long>")
    )


def written_alone(df: DataFrame, name: str) -> DataFrame:
    """As ``written``, but Spark deletes the shuffle files right after: they are large, and ``df`` isn't run again."""
    conf, cleanup = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(cleanup)
    conf.set(cleanup, "true")
    try:
        return written(df, name)
    finally:
        conf.set(cleanup, before)


def spread_of(counts: DataFrame, n: int) -> list[int]:
    """The sums over all shares of the first ``n`` numbers of ``spread``."""
    return [int(x or 0) for x in counts.filter("block is null").agg(*(F.sum(F.get("spread", F.lit(i))) for i in range(n))).first()]


def fitted(counts: DataFrame, pairs: DataFrame) -> Model:
    """The model from the rows of ``word_counts`` and ``pair_counts`` that sum up the shares."""
    spread = spread_of(counts, 6)
    spelt = counts.filter("block is null").select(F.explode(F.arrays_zip("grams", "times")).alias("g")).groupBy(F.col("g.grams").alias("gram"))
    found = spelt.agg(F.sum("g.times").alias("n")).toArrow().sort_by("gram")
    levels = kneser_ney(*(found[c].to_numpy().astype(np.int64) for c in ("gram", "n"))) if len(found) else []
    off = discounts(spread[:4])
    lost = off[1] * spread[0] + off[2] * spread[1] + off[3] * sum(spread[2:5])
    return Model(levels, max(1, spread[5]), off, lost / max(1, spread[5]), discounts(spread_of(pairs, 4)))


def scored(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, lang``, the counts of the rules, and the log perplexity per word (null without words).

    ``log_perplexity`` expects each word after the one before it, ``alone`` by its own frequency.
    """
    blocks = bucketed(word_blocks(docs), "block", "quality_blocks")
    marked = blocks.join(written(copies(blocks), "copied_texts").hint("shuffle_hash"), "block", "left")
    pairs = written_alone(pair_counts(marked), "pair_counts")
    counts = written_alone(word_counts(marked, pairs), "word_counts")
    model = docs.sparkSession.sparkContext.broadcast(fitted(counts, pairs))
    kinds = {c: docs.schema[c].dataType.simpleString() for c in ("doc_id", "lang")}
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def measured(documents: pa.Table, answers: pa.Table) -> pa.Table:
        block = block_of(*(documents[c][0] for c in HELD))
        stats = answered(answers.filter(pc.invert(answers["of_pairs"])), WORD_STATS)
        alone = model.value.log_probabilities(block.words, stats[0])
        score = alone[block.running]
        score[block.follows] = model.value.after(alone, stats, block, block.pair_answers(answers.filter(answers["of_pairs"]))[0])[block.pair]
        ends = np.cumsum(block.n)

        def per_word(logs: np.ndarray) -> pa.Array:
            sums = np.append(0.0, np.cumsum(logs))
            return pa.array((sums[ends - block.n] - sums[ends]) / np.maximum(1, block.n), mask=block.n == 0)

        return pa.table(
            [*(documents[c].combine_chunks().flatten() for c in ("doc_ids", "hashes", "langs")), *map(pa.array, block.rules.T),
             per_word(score), per_word(alone[block.running])],
            ["doc_id", "text_hash", "lang", *names, "log_perplexity", "alone"],
        )

    answers = [t.filter("block is not null").select("block", "share", "n", "answer", F.lit(t is pairs).alias("of_pairs")) for t in (pairs, counts)]
    return (
        blocks.select("block", "doc_ids", "langs", *HELD).groupBy("block").cogroup(answers[0].unionByName(answers[1]).groupBy("block"))
        .applyInArrow(measured, f"doc_id {kinds['doc_id']}, text_hash long, lang {kinds['lang']}, {RULES}, log_perplexity double, alone double")
    )


def quality(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, text_hash, lang``, the counts, ``base_failed, log_perplexity, kept``.

    A document fails the base rules with fewer than 50 words or when over half
    of its words lie in repeated runs of three; null counts as empty. Others
    are kept if their perplexity lies in the band of their language: around
    the quartiles of the distinct texts that pass the base rules, and wider for
    short documents. Documents without a language share a band. The upper limit
    is for words after each other, which shuffled text exceeds. The lower one is
    for single words: a near copy elsewhere makes a text's pairs expected, but hardly its words.
    """
    return _judged(written(scored(docs), "quality")).drop("alone")


def _judged(rows: DataFrame) -> DataFrame:
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    rows = rows.withColumn("base_failed", failed)
    measures = ("log_perplexity", "alone")
    texts = rows.filter("not base_failed").groupBy(F.col("lang").alias("band_lang"), "text_hash").agg(*(F.min(m).alias(m) for m in measures))
    quartiles = F.array(*(F.percentile_approx(m, [0.25, 0.75], 10000) for m in measures))
    bands = texts.groupBy("band_lang").agg(quartiles.alias("q"), F.count("*").alias("documents"))
    wider = F.sqrt((1 + F.try_divide(F.lit(SHORT_WORDS), F.col("n_words"))) * (1 + FEW_DOCUMENTS / F.col("documents")))

    def limits(measure: int) -> tuple[Column, Column]:
        low, high = F.get(F.get("q", F.lit(measure)), F.lit(0)), F.get(F.get("q", F.lit(measure)), F.lit(1))
        margin = F.greatest(BAND_WIDTHS * (high - low), F.lit(LEAST_MARGIN)) * wider
        return low - margin, high + margin

    inside = (F.col("log_perplexity") <= limits(0)[1]) & (F.col("alone") >= limits(1)[0])
    return (
        rows.join(bands, F.col("lang").eqNullSafe(F.col("band_lang")), "left")
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False)))
        .drop("band_lang", "q", "documents")
    )


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass all rules."""
    return rows_of(docs, quality(docs).filter("kept").select("doc_id", "text_hash"))
