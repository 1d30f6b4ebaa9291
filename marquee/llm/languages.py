"""Language identification, word by word: a linear-chain conditional random field.

Each word is scored for every language by its affixes, its letter pairs and
triples, and whether it is in a language's lexicon; learned transitions join
the words of a text. Forward-backward gives every word the probability of each
language, so texts that switch language are labelled in parts.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.blocks import Numbers, some_at_once

#: At most about so many passages of each language, of so many words each, are learned from.
PASSAGES, PASSAGE_WORDS = 1500, 60
LEXICON_WORDS = 2000
FEATURE_BITS = 18
LETTERS = 24
TAGGED_CHARS = 1 << 22
SEQUENCES, SEQUENCE_WORDS, ROUNDS, RATE, SHRINK = 3000, 40, 60, 0.3, 1e-4
#: Text without spaces has clauses for words: their pieces are labelled one after another.
WORD = regex.compile(rf"\p{{L}}[\p{{L}}\p{{M}}]{{0,{LETTERS - 1}}}")
UNKNOWN = "und"


def shapes(words: list[str]) -> np.ndarray:
    """Hashed affixes, letter pairs and triples of each word; 0 where a word has fewer."""
    letters = np.array(words, f"<U{LETTERS}").view(np.uint32).reshape(len(words), LETTERS).astype(np.uint64)
    length = (letters > 0).sum(1)
    rows = np.arange(len(words))
    found = []

    def add(value: np.ndarray, there: np.ndarray, kind: int) -> None:
        mixed = (value * np.uint64(16) + np.uint64(kind)) * np.uint64(0x9E3779B97F4A7C15)
        found.append(np.where(there, (mixed >> np.uint64(64 - FEATURE_BITS)) | np.uint64(1), 0))

    base = np.uint64(0x110000)
    start, end = np.zeros(len(words), np.uint64), np.zeros(len(words), np.uint64)
    for n in range(1, 4):
        start = start * base + letters[:, n - 1]
        end = end * base + letters[rows, np.maximum(length - n, 0)]
        add(start, length >= n, n)
        add(end, length >= n, 3 + n)
    for n in (2, 3):
        for i in range(LETTERS - n + 1):
            run = np.zeros(len(words), np.uint64)
            for j in range(n):
                run = run * base + letters[:, i + j]
            add(run, length >= i + n, 5 + n)
    return np.stack(found, 1).astype(np.int64)


@dataclass
class Tagger:
    """Weights of the field: per feature and language, per language in whose lexicon a word is, per transition."""

    languages: list[str]
    lexicon: dict[str, int]
    of_shape: np.ndarray
    of_lexicon: np.ndarray
    transitions: np.ndarray

    def in_lexicons(self, words: list[str]) -> np.ndarray:
        masks = [self.lexicon.get(w, 0) for w in words]
        return np.array([[m >> i & 1 for i in range(len(self.languages))] for m in masks], np.float32).reshape(len(words), -1)

    def word_scores(self, words: list[str]) -> np.ndarray:
        scores = np.zeros((len(words), len(self.languages)), np.float32)
        for i in range(0, len(words), 1 << 13):
            some = words[i : i + (1 << 13)]
            scores[i : i + len(some)] = self.of_shape[shapes(some)].sum(1) + self.in_lexicons(some) @ self.of_lexicon
        return scores


def posteriors(scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray, moved: np.ndarray | None = None) -> np.ndarray:
    """The probability of each language for each word, by forward-backward over all texts at once.

    ``scores`` has the words of all texts one after another. Texts are stepped
    through together, longest first, so those that have ended drop out. If
    given, ``moved`` gains the expected number of moves between languages.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    running = np.searchsorted(-lengths[order], -np.arange(1, int(lengths.max(initial=0)) + 1), side="right")
    local = np.exp(scores - scores.max(1, keepdims=True))
    moves = np.exp(transitions - transitions.max()).astype(np.float32)
    forward = np.empty_like(local)
    for t, n in enumerate(running):
        at = starts[:n] + t
        now = local[at] if t == 0 else (state[:n] @ moves) * local[at]
        state = now / now.sum(1, keepdims=True)
        forward[at] = state
    after = np.ones((len(lengths), scores.shape[1]), np.float32)
    for t in range(len(running) - 1, -1, -1):
        at = starts[: running[t]] + t
        both = forward[at] * after[: len(at)]
        forward[at] = both / both.sum(1, keepdims=True)
        rest = local[at] * after[: len(at)]
        if moved is not None and t:
            before = forward[at - 1]
            moved += moves * ((before / ((before @ moves) * rest).sum(1, keepdims=True)).T @ rest)
        back = rest @ moves.T
        after[: len(at)] = back / back.sum(1, keepdims=True)
    return forward


def fit(passages: list[tuple[str, str]], seed: int = 7) -> Tagger:
    """Learn from (language, text) passages, joined at random so that the field sees switches."""
    found = [(lang, WORD.findall(text.lower())) for lang, text in sorted(passages)]
    found = [(lang, words) for lang, words in found if words]
    languages = sorted({lang for lang, _ in found})
    number = {lang: i for i, lang in enumerate(languages)}
    often = defaultdict(Counter)
    for lang, words in found:
        often[lang].update(words)
    lexicon: dict[str, int] = Counter()
    for lang, counts in often.items():
        for word in sorted(counts, key=lambda w: (-counts[w], w))[:LEXICON_WORDS]:
            lexicon[word] |= 1 << number[lang]
    k = len(languages)
    tagger = Tagger(languages, dict(lexicon), np.zeros((1 << FEATURE_BITS, k), np.float32), np.zeros((k, k), np.float32), np.zeros((k, k), np.float32))
    if k < 2:
        return tagger
    rng, known = np.random.default_rng(seed), Numbers()
    of_lang = [[w for lang, w in found if lang == name] for name in languages]
    words, labels = [], []
    for _ in range(SEQUENCES):
        sequence: list[str] = []
        while len(sequence) < SEQUENCE_WORDS:
            lang = int(rng.integers(k))
            passage = of_lang[lang][rng.integers(len(of_lang[lang]))]
            first, size = rng.integers(len(passage)), rng.integers(5, SEQUENCE_WORDS)
            part = passage[first : first + size]
            sequence += part
            labels += [lang] * len(part)
        labels = labels[: len(words) + SEQUENCE_WORDS]
        words += [known[w] for w in sequence[:SEQUENCE_WORDS]]
    word, label = np.array(words), np.array(labels)
    lengths = np.full(SEQUENCES, SEQUENCE_WORDS)
    shape, lexical, true = shapes(list(known)), tagger.in_lexicons(list(known)), np.eye(k, dtype=np.float32)[label]
    follows = np.arange(len(word)) % SEQUENCE_WORDS > 0
    weights = [tagger.of_shape, tagger.of_lexicon, tagger.transitions]
    squares = [np.full_like(w, 1e-6) for w in weights]
    for _ in range(ROUNDS):
        scores = (tagger.of_shape[shape].sum(1) + lexical @ tagger.of_lexicon)[word]
        expected = np.zeros((k, k))
        p = posteriors(scores, tagger.transitions, lengths, expected)
        missed = np.stack([np.bincount(word, (true - p)[:, i], len(known)) for i in range(k)], 1)
        by_shape = np.stack([np.bincount(shape.ravel(), np.repeat(missed[:, i], shape.shape[1]), 1 << FEATURE_BITS) for i in range(k)], 1)
        by_shape[0] = 0
        moved = np.roll(true, 1, 0)[follows].T @ true[follows]
        for w, total, slope in zip(weights, squares, (by_shape, lexical.T @ missed, moved - expected)):
            slope = slope / len(word) - SHRINK * w
            total += slope**2
            w += RATE * slope / np.sqrt(total)
    return tagger


def passages(labelled: DataFrame) -> list[tuple[str, str]]:
    """A bounded, seeded choice of passages of each language from ``doc_id, text, lang``."""
    usable = labelled.filter("text is not null and lang is not null")
    shares = [F.lit(x) for lang, n in usable.groupBy("lang").count().collect() for x in (lang, PASSAGES / n)]
    if not shares:
        return []
    draw = F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1 << 30)) / float(1 << 30)
    words = F.split("text", r"\s+")
    first = F.pmod(F.xxhash64("doc_id"), F.greatest(F.lit(1), F.size("words") - PASSAGE_WORDS)) + 1
    chosen = usable.filter(draw < F.create_map(*shares)[F.col("lang")]).select("doc_id", "lang", words.alias("words"))
    return [tuple(r) for r in chosen.select("lang", F.array_join(F.slice("words", first.cast("int"), PASSAGE_WORDS), " ")).collect()]


def identify(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """``doc_id, lang_pred, score`` of every row, from its text alone.

    ``score`` is the mean probability of the predicted language over all words.
    A text that is null or has no letter is ``und`` with score 0, as are all
    texts if the tagger knows no language.
    """
    model = docs.sparkSession.sparkContext.broadcast(tagger)

    def tagged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = model.value
        names = np.array([*tagger.languages, UNKNOWN], object)
        for batch in batches:
            at = 0
            for texts in some_at_once(batch["text"], TAGGED_CHARS):
                numbers = Numbers()
                found = [np.fromiter(map(numbers.__getitem__, WORD.findall(t.lower())), np.int64) for t in texts]
                lengths = np.array([len(f) for f in found])
                best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
                if tagger.languages and lengths.any():
                    p = posteriors(tagger.word_scores(list(numbers))[np.concatenate(found)], tagger.transitions, lengths)
                    some = lengths > 0
                    mean = np.add.reduceat(p, (np.cumsum(lengths) - lengths)[some], axis=0, dtype=np.float64) / lengths[some][:, None]
                    best[some], score[some] = mean.argmax(1), np.clip(mean.max(1), 0, 1)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(at, len(texts)), pa.array(names[best], pa.string()), pa.array(score)],
                    ["doc_id", "lang_pred", "score"],
                )
                at += len(texts)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(tagged, f"doc_id {kind}, lang_pred string, score double")
