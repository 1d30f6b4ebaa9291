import os

from tokenizers import Tokenizer

from marquee.llm import tokens
from marquee.llm.jobs import tokenizer_file


def whole(path=None):
    return Tokenizer.from_file(path or tokenizer_file())


def test_ids_equal_those_of_whole_texts_and_decode_to_them(documents):
    encoded = tokens.encode(documents, tokenizer_file())
    rows = tokens.decode(encoded, tokenizer_file()).collect()
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    bpe = whole()
    assert len(rows) == documents.count()
    for r in rows:
        assert r.ids == bpe.encode(texts[r.doc_id], add_special_tokens=False).ids, r.doc_id
        assert r.text == bpe.decode(r.ids, skip_special_tokens=False) == texts[r.doc_id]


def test_every_character_is_cut_as_by_the_tokenizer():
    bpe, splitter = whole().pre_tokenizer, tokens.Splitter.of(whole().to_str())
    points = [chr(i) for i in range(0x30000) if not 0xD800 <= i < 0xE000]
    different = []
    for i in range(0, len(points), 256):
        some = points[i : i + 256]
        text = "".join(f"a{c}{c} b1{c}2 {c}" for c in some)
        at, cuts = 0, []
        for word in splitter.words(text):
            cuts.append((at, at := at + len(word)))
        if cuts != [span for _, span in bpe.pre_tokenize_str(text)]:
            different.append(hex(ord(some[0])))
    assert not different


def test_ids_that_cut_a_character_decode_to_replacement_characters(spark):
    ids = whole().encode("😀é").ids
    rows = spark.createDataFrame([(ids[:1],), ([],), (ids,)], "ids array<int>")
    texts = {tuple(r.ids): r.text for r in tokens.decode(rows, tokenizer_file()).collect()}
    assert texts == {tuple(i): whole().decode(i, skip_special_tokens=False) for i in (ids[:1], [], ids)}


def test_several_blocks_agree_with_one(documents, monkeypatch):
    once = {str(r) for r in tokens.encode(documents, tokenizer_file()).collect()}
    monkeypatch.setattr(tokens, "BLOCK_CHARS", 3000)
    monkeypatch.setattr(tokens, "KNOWN_WORDS", 10)
    assert {str(r) for r in tokens.encode(documents, tokenizer_file()).collect()} == once


def test_no_rows(no_documents):
    assert tokens.decode(tokens.encode(no_documents, tokenizer_file()), tokenizer_file()).count() == 0
    assert os.path.exists(tokenizer_file())
