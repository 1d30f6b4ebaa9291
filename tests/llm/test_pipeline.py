"""The stages in a row: each keeps the documents' columns, and the last gives the ids of their texts."""

import random

from tokenizers import Tokenizer

import corpus_pipeline
from marquee.llm.jobs import tokenizer_file
from marquee.session import output_path


def test_stages_take_effect_one_after_another(spark):
    rng = random.Random(8)
    prose = [" ".join("".join(rng.choices(["ver", "lo", "ti", "sen", "da"], k=3)) for _ in range(400)) for _ in range(40)]
    texts = [*prose, *prose[:10], *(p.replace(" ", "\n", 3) for p in prose[10:20]), "too short", None, "same words again " * 60]
    rows = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)]
    folder = output_path(spark, "pipeline_test")
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    table.write.parquet(f"{folder}/documents.parquet")
    docs, counts = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        assert docs.columns == table.columns
        counts.append(docs.count())
    assert counts == [60, 40, 40]
    bpe, rows = Tokenizer.from_file(tokenizer_file()), corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in rows} <= set(range(40)) and len(rows) >= 20
    assert all(r.text == texts[r.doc_id] and r.ids == bpe.encode(r.text).ids for r in rows)
