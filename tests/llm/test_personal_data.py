import re

from marquee.llm import personal_data as pd_

#: Made-up numbers and addresses.
TEXTS = [
    None, "", "mail a.b@c.example.com, a@b.c@d.e and x@y no @z.com q@r.s_t@u.v. w@x.y",
    "1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.4 é1.2.3.4 10.0.0.1", "4111 1111 1111 1111 x 4111-1111-1111-1112 4111111111111111",
    "4111  1111 1111 1111 1 2 3 4111111111111111 5", "+1 (743) 555-3824 +49.30.1234567- +1 2 +12345678901234567",
    'token = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff" id a1', "1" * 9000, "1 " * 9000, "a" * 9000 + "@", "😀 a@b.cd 😀 1.1.1.1",
    "account 9807915762804490 konto 9807915762804491", "+1 (743) 555-3824+1 (743) 555-3824", "a@b.c" * 300,
]
BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, match):
    number = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "card":
        total = sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(number)))
        return 14 <= len(number) <= 19 and total % 10 == 0
    return kind == "email" or 10 <= len(number) <= 15


def expected(text):
    order = list(BASE)
    found = [(m.start(), order.index(k) + 1, k, m.end()) for k, p in BASE.items() for m in re.finditer(p, text or "") if valid(k, m[0])]
    return sorted(found)


def frame(spark, texts):
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, *rows[2:3]], "doc_id long, text string, start string, kind string")


def test_base_spans_equal_those_of_the_plain_patterns(spark):
    rows = pd_.personal_data(frame(spark, TEXTS)).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        assert [(s.start, s.rank, s.kind, s.end) for s in r.spans if s.base] == expected(TEXTS[r.doc_id]), r.doc_id


def test_keys_are_added_and_words_are_not(spark):
    key = "9233a8ecf7c5b09fe5949719b6b82bc439e9329b"
    texts = [f'the token = "{key[i:] + key[:i]}" here' for i in range(30)] + [f"see chapter-one-of-part-{i}-again/x" for i in range(30)]
    found = {r.doc_id: [s.kind for s in r.spans] for r in pd_.personal_data(frame(spark, texts)).collect()}
    assert found == {i: ["secret"] if i < 30 else [] for i in range(60)}


def test_maximisation_finds_the_labeler_that_guesses():
    counted = [("k", (1, 1, 1), 40), ("k", (1, 1, 0), 40), ("k", (0, 0, 1), 50), ("k", (0, 0, 0), 50), ("k", (-1, -1, 1), 1)]
    sure = pd_.agree(counted)
    assert sure["k", (1, 1, 0)] > 0.95 and sure["k", (0, 0, 1)] < 0.05


def test_no_rows(spark):
    assert pd_.personal_data(frame(spark, TEXTS).limit(0)).count() == 0
    assert [r.spans for r in pd_.personal_data(frame(spark, ["no data"] * 3)).collect()] == [[]] * 4
