"""Documents without an id, or with one that others have too, are told apart by their texts."""

import random

import pytest

import corpus_pipeline
from marquee.llm import mixing, quality


@pytest.fixture(scope="module")
def unnamed(spark):
    """Made-up prose: five documents without an id, three with the same one, copies, and one that is too short."""
    rng = random.Random(4)
    prose = [" ".join("".join(rng.choices(["ver", "lo", "ti", "sen", "da"], k=3)) for _ in range(300)) for _ in range(30)]
    ids = [None] * 5 + [7] * 3 + list(range(100, 122))
    rows = [*zip(ids, prose), (None, prose[0]), (7, prose[5].replace(" ", "  ", 2)), (7, "too short"), (None, None)]
    return spark.createDataFrame([(i, t, "en", "s") for i, t in rows], "doc_id long, text string, lang string, source string"), prose


def test_filters_keep_each_text_once(spark, unnamed):
    docs, prose = unnamed
    good = quality.good_documents(docs)
    assert good.count() == 32
    for _, stage in corpus_pipeline.STAGES[1:3]:
        kept = stage(spark, good, "")
        assert sorted(" ".join(r.text.split()) for r in kept.collect()) == sorted(prose)


def test_the_mix_counts_each_text_by_itself(unnamed):
    docs, prose = unnamed
    once = docs.filter("text is not null").dropDuplicates(["text"])
    planned = {r.text_hash: r.taken // r["size"] for r in mixing.mixed(once).collect() if r.taken}
    assert mixing.mixture(once).count() == sum(planned.values())
