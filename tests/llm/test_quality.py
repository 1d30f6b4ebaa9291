import math
import random
from collections import Counter

import numpy as np

from marquee.llm import quality as q


def plain_counts(text):
    words = text.encode().split()
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often, inside = Counter(windows), set()
    for i, w in enumerate(windows):
        if often[w] > 1:
            inside |= {i, i + 1, i + 2}
    seen, dup = set(), 0
    for line in text.split("\n"):
        if line.encode().split():
            dup += line in seen
            seen.add(line)
    chars = sum(len(w.decode()) for w in words)
    return len(words), chars, sum(c in "#*$%&|<>" for c in text), dup, len(inside)


def test_counts_equal_those_by_the_book(documents):
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    rows = q.quality(documents).collect()
    assert len(rows) == documents.count()
    for r in rows:
        n = plain_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == n, r.doc_id
        assert r.base_failed == (n[0] < 50 or 100 * n[4] > 50 * n[0])
        assert not (r.base_failed and r.kept)


def test_probabilities_of_a_context_add_up_to_one():
    rng = np.random.default_rng(0)
    grams, n = np.unique(q.grams(["ab ba cab abba " * 9, "bac cabac a"], q.symbol_table())[0], return_counts=True)
    levels = q.kneser_ney(grams.astype(np.int64), n)
    for context in [int(grams[3]) >> 6, int(grams[-1]) >> 6, int(rng.integers(0, 1 << 18))]:
        every = (context << 6) + np.arange(64)
        assert math.isclose(np.exp(q.log_probabilities(levels, every)).sum(), 1, rel_tol=1e-9)


def test_noise_leaves_the_band_and_prose_stays(spark):
    rng = random.Random(1)
    syllables = ["ver", "lo", "ti", "sen", "da", "mo", "ri"]
    prose = [" ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(150)) for _ in range(200)]
    noise = ["".join(rng.choices("qxzjkvw#%8 ", k=900)) for _ in range(3)]
    flat = ["a b c d e " + " ".join("t" * i for i in range(1, 90))]
    rows = [(i, t, "en") for i, t in enumerate([*prose, *noise, *flat])]
    kept = {r.doc_id for r in q.good_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert kept == set(range(200))


def test_a_text_that_fills_most_of_a_language_does_not_push_out_the_others(spark):
    rng = random.Random(2)
    syllables = ["ver", "lo", "ti", "sen", "da", "mo", "ri"]
    prose = [" ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(150)) for _ in range(100)]
    rows = [(i, t, "fr") for i, t in enumerate([*prose, *prose[:1] * 300])]
    once, often = (
        {r.doc_id: r for r in q.quality(spark.createDataFrame(some, "doc_id long, text string, lang string").repartition(4)).collect()}
        for some in (rows[:100], rows)
    )
    assert all(r.kept for r in often.values())
    assert all(math.isclose(often[i].log_perplexity, r.log_perplexity, rel_tol=1e-9) for i, r in once.items())


def test_words_out_of_order_leave_the_band(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghijklmnop", k=5)) for _ in range(200)]
    follow = {w: rng.choices(words, k=3) for w in words}

    def prose():
        text = [rng.choice(words)]
        while len(text) < 200:
            text.append(rng.choice(follow[text[-1]]))
        return text

    texts = [prose() for _ in range(200)]
    shuffled = [rng.sample(t, len(t)) for t in texts[:5]]
    rows = [(i, " ".join(t), "en") for i, t in enumerate([*texts, *shuffled])]
    found = {r.doc_id: r for r in q.quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert {i for i, r in found.items() if r.kept} == set(range(200))
    assert all(found[200 + i].log_perplexity > found[i].log_perplexity + 1 for i in range(5))

    pairs = Counter(p for _, text, _ in rows for t in [text.split()] for p in zip(t, t[1:]))
    singles, heads = Counter(w for _, text, _ in rows for w in text.split()), Counter()
    for (first, _), n in pairs.items():
        heads[first] += n
    off = q.discounts([sum(n == k for n in pairs.values()) for k in (1, 2, 3, 4)])
    lost = Counter()
    for (first, _), n in pairs.items():
        lost[first] += off[min(n, 3)]
    by_word = q.discounts([sum(n == k for n in singles.values()) for k in (1, 2, 3, 4)])
    total, text = sum(singles.values()), texts[0]

    def alone(word):  # all words are frequent, so that spelling adds next to nothing
        return (singles[word] - 1 - by_word[3]) / total

    score = math.log(alone(text[0]))
    for first, second in zip(text, text[1:]):
        n, room = pairs[first, second], heads[first] - 1
        single = (lost[first] - off[min(n, 3)] + off[min(n - 1, 3)]) / room
        score += math.log((n - 1 - off[min(n - 1, 3)]) / room + single * alone(second))
    assert math.isclose(found[0].log_perplexity, -score / len(text), rel_tol=1e-3)


def test_near_copies_stay(spark):
    rng = random.Random(8)
    words = [a + b + c for a in ("ver", "lo", "ti", "sen") for b in ("da", "mo", "ri", "") for c in ("n", "s", "l", "")]
    texts = [rng.choices(words, weights=range(1, len(words) + 1), k=220) for _ in range(300)]
    near = [[rng.choice(words) if i % 40 == 7 else w for i, w in enumerate(t)] for t in texts[:60]]
    rows = [(i, " ".join(t), "en") for i, t in enumerate([*texts, *near])]
    assert q.good_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string")).count() == len(rows)


def test_no_rows(no_documents):
    assert q.quality(no_documents).count() == 0
    assert q.good_documents(no_documents).columns == no_documents.columns


def test_texts_of_no_or_one_word(spark):
    rows = [(1, None, "en"), (2, " ", "en"), (3, "word", None), (4, "word", None)]
    for some in (rows[:2], rows):
        found = {r.doc_id: r for r in q.quality(spark.createDataFrame(some, "doc_id long, text string, lang string").coalesce(1)).collect()}
        assert [found[i].log_perplexity is None for i, _, _ in some] == [True, True, False, False][: len(some)]
        assert not any(r.kept for r in found.values())
