import random

import pytest

#: Columns that the operators also use themselves.
CLASHING = ["size", "digest", "fingerprint", "salt", "ids", "block", "turn", "shard", "_id", "_copies", "gram", "n"]


def odd_texts() -> list:
    """Made-up texts with the cases that trip text code up."""
    rng = random.Random(5)
    words = [f"{a}{b}" for a in ("ka", "lo", "mé", "Zu", "ti") for b in ("ra", "né", "pos", "x", "", "1")]
    prose = [" ".join(rng.choices(words, k=rng.choice([3, 40, 120, 300]))) for _ in range(60)]
    return [
        None, None, "", "", "   ", "\n\t\x0b", "a", "a b", "A  B", "a\nb", "one two three", "ONE TWO three",
        " x y\x1cz\x85w", "tail <|endoftext|> here<|endoftext|>", "it's we'll 'S ''s  x", "日本語 テキスト ١٢٣ ½ 😀😀",
        "é ‍ � \x00 nul", "same line\nsame line\n\n\nother\nsame line ", "x" * 5000, "7 " * 3000, "ab " * 40_000,
        *prose, *prose[:20], *(p.replace(" ", "  ") for p in prose[:5]), *(p + " end" for p in prose[:30]),
    ]


@pytest.fixture(scope="session")
def documents(spark):
    """Odd rows: nulls, empty and very long texts, copies, a repeated row, and clashing columns."""
    rows = [
        (i, text, [None, "en", "fr"][i % 3], [None, "b", "a", "é", "B"][i % 5 if i % 7 else 1], *["clash"] * len(CLASHING))
        for i, text in enumerate(odd_texts())
    ]
    names = ", ".join(f"{c} string" for c in CLASHING)
    return spark.createDataFrame([*rows, rows[9]], f"doc_id long, text string, lang string, source string, {names}")


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.limit(0)
