import random

import numpy as np

from marquee.llm import languages as lg

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "ein", "tu"], "cc": ["eau", "ré", "ou", "lo"]}


def prose(lang, n, rng):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n))


def taught():
    rng = random.Random(0)
    return lg.fit([(lang, prose(lang, 50, rng)) for lang in SYLLABLES for _ in range(60)])


def test_held_out_texts_and_switches_within_one_are_labelled(spark):
    rng, tagger = random.Random(1), taught()
    rows = [(i, prose(lang, 30, rng), lang) for i, lang in enumerate(list(SYLLABLES) * 20)]
    found = lg.identify(spark.createDataFrame(rows, "doc_id long, text string, lang string"), tagger).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {r[0]: r[2] for r in rows}
    words = (prose("aa", 12, rng) + " " + prose("bb", 12, rng)).split()
    p = lg.posteriors(tagger.word_scores(words), tagger.transitions, np.array([24]))
    assert (p[:12].argmax(1) == 0).mean() > 0.8 and (p[12:].argmax(1) == 1).mean() > 0.8


def test_forward_backward_equals_the_sum_over_all_paths():
    from itertools import product

    rng = np.random.default_rng(2)
    moves, lengths = rng.normal(size=(3, 3)), np.array([2, 0, 4, 1])
    scores = rng.normal(size=(7, 3)).astype(np.float32)
    moved, all_moved = np.zeros((3, 3)), np.zeros((3, 3))
    found, at = lg.posteriors(scores, moves, lengths, moved), 0
    for n in lengths:
        total, pairs = np.zeros((n, 3)), np.zeros((3, 3))
        for path in product(range(3), repeat=int(n)):
            p = np.exp(sum(scores[at + i, s] for i, s in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:])))
            for i, s in enumerate(path):
                total[i, s] += p
            for a, b in zip(path, path[1:]):
                pairs[a, b] += p
        if n:
            np.testing.assert_allclose(found[at : at + n], total / total.sum(1, keepdims=True), rtol=1e-4)
            all_moved += pairs / total[0].sum()
        at += n
    np.testing.assert_allclose(moved, all_moved, rtol=1e-4)


def test_a_text_without_spaces_is_labelled_in_pieces():
    rng, tagger = random.Random(3), taught()
    text = prose("aa", 80, rng).replace(" ", "") + prose("bb", 60, rng).replace(" ", "")
    pieces = lg.WORD.findall(text)
    assert "".join(pieces) == text and max(map(len, pieces)) <= lg.LETTERS
    best = lg.posteriors(tagger.word_scores(pieces), tagger.transitions, np.array([len(pieces)])).argmax(1)
    assert (best[:5] == 0).all() and (best[-5:] == 1).all()


def test_odd_texts(documents, no_documents, spark):
    rows = lg.identify(documents, taught()).collect()
    texts = {r.doc_id: r.text for r in documents.collect()}
    assert len(rows) == documents.count()
    assert all((r.lang_pred == "und") == (not lg.WORD.search(texts[r.doc_id] or "")) and 0 <= r.score <= 1 for r in rows)
    assert lg.identify(no_documents, taught()).count() == 0
    untaught = lg.fit(lg.passages(no_documents))
    assert {r.lang_pred for r in lg.identify(documents, untaught).collect()} == {"und"}
    assert lg.fit([("aa", "one language")]).languages == ["aa"]


def test_passages_are_bounded_per_language(documents, monkeypatch):
    monkeypatch.setattr(lg, "PASSAGE_WORDS", 5)
    found = lg.passages(documents)
    assert {lang for lang, _ in found} == {"en", "fr"}
    assert all(len(text.split()) <= 5 for _, text in found)
