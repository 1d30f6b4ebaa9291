"""Personal data in texts: checked patterns, and further spans that weakly supervised labelers agree on.

E-mail addresses, IP addresses, payment cards and phone numbers that pass
their checks are always found. Long numbers and keys are candidates: several
labelers vote on each span (its form, gazetteers, the words before it, what it
is embedded in) or abstain. Expectation-maximisation over the votes estimates
how reliable each labeler is and how likely each span is personal; a naive
Bayes classifier over the spans' own features learns from that and decides.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.tables import written

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "number", "secret")
#: Each pattern starts where a run of its characters does, so long runs are read once.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{16,}+",
}
BEFORE_CHARS = 32

#: Cues before personal data, in several languages.
CUES = r"(?i)\b(token|key|secret|password|passwd|api|auth|card|carte|karte|tarjeta|account|iban|konto|compte|cuenta|id)\b\W*$"
#: First digits of the large card issuers.
CARD_PREFIX = r"^(4|5[1-5]|2[2-7]|3[47]|6011|65)"
#: Top-level domains that most addresses end in.
DOMAINS = r"(?i)\.(com|org|net|edu|gov|io|de|fr|es|uk|eu)$"
#: Calling codes of large countries.
CALLING_CODES = r"^(1|7|20|27|3[0-49]|4[0-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])"
#: First characters of widely used access keys.
KEY_PREFIX = r"^(AKIA|ghp_|gho_|sk-|pk-|xox[abp]-|AIza)"
#: Networks that never name a person's machine on the internet.
PRIVATE_NETWORK = r"^(0|10|127|192\.168|169\.254)\."


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes(kind: Column, match: Column) -> Column:
    """Whether a match of a base kind passes its check."""
    def small(part: Column) -> Column:
        plain = F.regexp_replace(part, "^0+(?=[0-9])", "")
        return (F.length(plain) <= 3) & (F.coalesce(F.substring(plain, 1, 3).try_cast("int"), F.lit(999)) <= 255)

    return (
        F.when(kind == "email", True)
        .when(kind == "ip", F.forall(F.split(match, r"\."), small))
        .when(kind == "card", F.call_function("luhn_check", digits(match)))
        .when(kind == "phone", F.length(digits(match)).between(10, 15))
        .otherwise(False)
    )


def candidates(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, kind, start, end, match, before, after, base``: all matches of all patterns.

    ``start`` and ``end`` count characters. A card number that fails its check
    becomes a ``number``; other matches that fail are dropped.
    """
    text = F.col("text")

    def found(kind: str) -> Column:
        gaps, matches = F.split(text, PATTERNS[kind], -1), F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0))
        each = F.transform(
            F.arrays_zip(gaps.alias("gap"), F.slice(gaps, 2, 1 << 30).alias("next"), matches.alias("match")),
            lambda m: F.struct(
                F.lit(kind).alias("kind"), F.length(m["gap"]).alias("gap"), F.right(m["gap"], F.lit(BEFORE_CHARS)).alias("before"),
                F.left(m["next"], F.lit(1)).alias("after"), m["match"].alias("match"),
            ),
        )
        return F.when(text.rlike(PATTERNS[kind]), each)

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).filter(text.rlike("@|[0-9]"))
    matches = (
        rows.select("doc_id", F.xxhash64("text").alias("text_hash"), F.monotonically_increasing_id().alias("row"), F.explode(F.array(*map(found, PATTERNS))).alias("of_kind"))
        .select("doc_id", "text_hash", "row", F.posexplode("of_kind").alias("place", "m")).select("doc_id", "text_hash", "row", "place", "m.*")
    )
    so_far = Window.partitionBy("row", "kind").orderBy("place")
    end = F.sum(F.col("gap") + F.length("match")).over(so_far)
    placed = matches.filter("match is not null").withColumn("end", end).withColumn("start", F.col("end") - F.length("match"))
    checked = placed.withColumn("base", passes(F.col("kind"), F.col("match")))
    return (
        checked.filter(F.col("base") | F.col("kind").isin("card", "secret"))
        .withColumn("kind", F.when(F.col("base") | (F.col("kind") == "secret"), F.col("kind")).otherwise("number"))
        .select("doc_id", "text_hash", "kind", "start", "end", "match", "before", "after", "base").distinct()
    )


def votes(spans: DataFrame) -> DataFrame:
    """Add the labelers' votes: 1 for personal, 0 for not, -1 to abstain."""
    kind, match = F.col("kind"), F.col("match")
    form = F.when(kind == "secret", F.when(match.rlike("^([0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{64})$"), 1).otherwise(0))
    listed = (
        F.when(kind == "email", match.rlike(DOMAINS)).when(kind == "ip", ~match.rlike(PRIVATE_NETWORK))
        .when(kind.isin("card", "number"), digits(match).rlike(CARD_PREFIX))
        .when(kind == "phone", digits(match).rlike(CALLING_CODES)).otherwise(F.when(match.rlike(KEY_PREFIX), True))
    )
    embedded = F.col("before").rlike(r"[\p{L}\p{N}_./-]$") | F.col("after").rlike(r"^[\p{L}\p{N}_/-]")
    return spans.withColumns(
        {
            "by_form": F.coalesce(form, F.col("base").cast("int")),
            "by_list": F.coalesce(listed.cast("int"), F.lit(-1)),
            "by_cue": F.when(F.col("before").rlike(CUES), 1).otherwise(-1),
            "by_edge": F.when(embedded, 0).otherwise(1),
        }
    )


VOTES = ("by_form", "by_list", "by_cue", "by_edge")


def agree(counted: list[tuple[str, tuple[int, ...], int]], rounds: int = 40) -> dict[tuple[str, tuple[int, ...]], float]:
    """The probability that spans of a kind with these votes are personal, by expectation-maximisation.

    ``counted`` has (kind, votes, number of spans). A labeler's reliability is
    how often it votes yes on personal spans and on others; all start from the
    share of yes votes.
    """
    sure = {(k, v): (v.count(1) + 1) / (v.count(1) + v.count(0) + 2) for k, v, _ in counted}
    for _ in range(rounds):
        prior, yes = defaultdict(lambda: [1.0, 1.0]), defaultdict(lambda: [1.0, 1.0])
        for kind, vote, n in counted:
            for personal, share in ((1, sure[kind, vote]), (0, 1 - sure[kind, vote])):
                prior[kind][personal] += n * share
                for labeler, v in enumerate(vote):
                    if v >= 0:
                        yes[labeler, personal][v] += n * share
        for kind, vote, _ in counted:
            odds = math.log(prior[kind][1] / prior[kind][0])
            for labeler, v in enumerate(vote):
                if v >= 0:
                    one, other = yes[labeler, 1], yes[labeler, 0]
                    odds += math.log(one[v] / sum(one)) - math.log(other[v] / sum(other))
            sure[kind, vote] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return sure


def features() -> Column:
    """What the final classifier sees of a span: its kind, length, make-up, and what stands before it."""
    match = F.col("match")
    numeric = F.round(5 * F.length(digits(match)) / F.length(match)).cast("int")
    last = F.regexp_extract(F.col("before"), r"(.)\s*$", 1)
    before = F.when(last.rlike(r"\p{L}"), "letter").when(last.rlike(r"\p{N}"), "digit").when(last == "", "nothing").otherwise(last)
    return F.array(
        F.concat(F.lit("kind "), F.col("kind")), F.concat(F.lit("length "), F.least(F.length(match), F.lit(64)).cast("string")),
        F.concat(F.lit("digits "), numeric.cast("string")), F.concat(F.lit("before "), before),
        F.concat(F.lit("cue "), F.col("by_cue").cast("string")), F.concat(F.lit("edge "), F.col("by_edge").cast("string")),
    )


def personal_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, kind, start, end, base``: the spans found in ``docs`` (``doc_id, text``).

    What reaches the Spark driver are counts: of each combination of votes,
    and of the spans that share a feature.
    """
    spans = written(votes(candidates(docs)).withColumn("features", features()), "personal_candidates")
    counted = [(r[0], tuple(r[1:-1]), r[-1]) for r in spans.groupBy("kind", *VOTES).count().collect()]
    if not counted:
        return spans.select("doc_id", "text_hash", "kind", "start", "end", "base")
    sure = [(kind, *vote, p) for (kind, vote), p in agree(counted).items()]
    table = docs.sparkSession.createDataFrame(sure, ", ".join(["kind string", *(f"{v} int" for v in VOTES), "personal double"]))
    labelled = spans.join(F.broadcast(table), ["kind", *VOTES])
    total = labelled.agg(F.sum("personal"), F.sum(1 - F.col("personal"))).first()
    by_feature = (
        labelled.select(F.explode("features").alias("feature"), "personal").groupBy("feature")
        .agg(F.sum("personal").alias("yes"), F.sum(1 - F.col("personal")).alias("no"))
        .select("feature", (F.log((F.col("yes") + 1) / (total[0] + 2)) - F.log((F.col("no") + 1) / (total[1] + 2))).alias("odds"))
    )
    weights = F.create_map(*(F.lit(x) for row in by_feature.collect() for x in row))
    odds = F.aggregate("features", F.lit(math.log((total[0] + 1) / (total[1] + 1))), lambda sum_, f: sum_ + F.coalesce(weights[f], F.lit(0.0)))
    return spans.filter(F.col("base") | (odds > 0)).select("doc_id", "text_hash", "kind", "start", "end", "base")


def personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, spans``, an array of ``start, rank, kind, end, base`` in order.

    ``rank`` is the kind's place in ``KINDS``. Null counts as empty. Further
    spans may overlap those of the base kinds.
    """
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    found = personal_spans(docs).groupBy("doc_id", "text_hash").agg(
        F.sort_array(F.collect_list(F.struct("start", rank.alias("rank"), "kind", "end", "base"))).alias("spans")
    )
    rows = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("hash"))
    same = rows["doc_id"].eqNullSafe(found["doc_id"]) & (rows["hash"] == found["text_hash"])
    return rows.join(found, same, "left").select(rows["doc_id"], F.coalesce("spans", F.array().cast(found.schema["spans"].dataType)).alias("spans"))
