"""Quality rules as weak supervision, in DataFrame functions only.

Each rule votes for or against a text, or abstains. How often good and bad texts get each vote is
unknown and estimated from all texts together by expectation-maximisation. A text is kept by the
probability that it is good given all its votes, not by passing every rule: one objection of a rule
that also objects to texts which all others favour counts for little.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.session import scratch_path

SPACE = r"[\x20\x09-\x0D]"
#: Rounds of estimation at most, and the change of the share of good texts below which it ends.
ROUNDS, SETTLED = 30, 1e-5
AGAINST, ABSTAIN, FOR = -1, 0, 1
VOTES = (AGAINST, ABSTAIN, FOR)
#: What holds before any text is seen: the share of good texts, and how often good and bad ones get each
#: vote. It weighs as much as this number of texts, however many there are.
GOOD_TEXTS, GOOD_VOTES, BAD_VOTES = 0.9, (0.01, 0.09, 0.9), (0.2, 0.2, 0.6)
BELIEF_TEXTS = 20

#: For each rule: the measure it looks at, the range in which it votes for a text, and the wider one
#: outside of which it votes against; it abstains in between.
Range = tuple[float, float]
Rates = tuple[float, ...]
RULES: dict[str, tuple[str, Range, Range]] = {
    "sentences": ("n_stops, n_words", (0.03, 0.3), (0.005, 0.5)),
    "word_length": ("word_chars, n_words", (3.5, 8.0), (2.5, 12.0)),
    "symbols": ("n_symbols, n_words", (0.0, 0.02), (0.0, 0.1)),
    "sign_runs": ("n_sign_runs, n_words", (0.0, 0.02), (0.0, 0.1)),
    "repeated_lines": ("n_dup_lines, n_lines", (0.0, 0.1), (0.0, 0.5)),
    "repeated_words": ("n_repeat_words, n_words", (0.0, 0.1), (0.0, 0.3)),
    "capitals": ("n_capitals, word_chars", (0.001, 0.15), (0.0, 0.4)),
    "exclamations": ("n_exclamations, n_words", (0.0, 0.05), (0.0, 0.2)),
}


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts of words, characters, signs, lines and repetitions of every whole text.

    ``docs`` needs ``doc_id`` and ``text``. Words are runs of anything but ASCII white space.
    ``n_dup_lines`` counts lines with a word that equal an earlier line, and ``n_repeat_words`` the
    words in runs of three that the text holds twice or more; ``n_sign_runs`` counts signs that stand
    alone or in a row. A null text has none of anything.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select(
        "doc_id",
        F.filter(F.split(text, SPACE + "+"), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("bigint").alias("n_capitals"),
        F.regexp_count(text, F.lit("!")).cast("bigint").alias("n_exclamations"),
        F.regexp_count(text, F.lit(r"[.?](?=\s|$)")).cast("bigint").alias("n_stops"),
        F.regexp_count(text, F.lit(r"(?<!\S)[^\p{L}\p{N}\s]++(?!\S)|[#*$%&|<>]{2,}+")).cast("bigint").alias("n_sign_runs"),
    )
    signs = ["n_symbols", "n_capitals", "n_exclamations", "n_stops", "n_sign_runs"]
    counted = split.select(
        "doc_id",
        "words",
        *signs,
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
    )
    others = [c for c in counted.columns if c != "words"]

    def run(word: Column, i: Column) -> Column:
        return F.struct(F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)).alias("hash"), i.alias("at"))

    hashed = counted.select(*others, F.size("words").cast("bigint").alias("n_words"), F.transform("words", run).alias("runs"))
    ordered = hashed.select(*others, "n_words", F.sort_array(F.slice("runs", 1, F.greatest(F.col("n_words") - 2, F.lit(0)).cast("int"))).alias("runs"))

    def twice(item: Column, k: Column) -> Column:
        near = [F.coalesce(F.get("runs", k + d)["hash"] == item["hash"], F.lit(False)) for d in (1, -1)]
        return near[0] | near[1]

    starts = F.array_sort(F.transform(F.filter("runs", twice), lambda item: item["at"]))
    repeated = ordered.select(*others, "n_words", starts.alias("starts"))
    covered = F.aggregate(
        "starts",
        F.struct(F.lit(0).alias("total"), F.lit(0).alias("upto")),
        lambda seen, at: F.struct((seen["total"] + at + 3 - F.greatest(at, seen["upto"])).alias("total"), (at + 3).alias("upto")),
    )
    return repeated.select(*others, "n_words", covered["total"].cast("bigint").alias("n_repeat_words"))


def vote(rule: str) -> Column:
    """A rule's vote on a row of measures; it abstains where its measure has no value."""
    measure, good, fair = RULES[rule]
    value = F.expr(f"try_divide({measure})")
    return F.when(value.between(*good), FOR).when(~value.between(*fair), AGAINST).otherwise(ABSTAIN)


def good_probability(share: float, good: list[Rates], bad: list[Rates]) -> str:
    """SQL for the probability that a text is good, given its votes: from the share of good texts, and how
    often good and bad ones get each vote of each rule."""

    def likely(part: float, rates: list[Rates]) -> str:
        return " * ".join([f"{part!r}D", *(f"get(array({', '.join(f'{x!r}D' for x in r)}), 1 + {rule})" for rule, r in zip(RULES, rates, strict=True))])

    return f"({likely(share, good)}) / ({likely(share, good)} + {likely(1 - share, bad)})"


def estimate(patterns: DataFrame) -> tuple[float, list[Rates], list[Rates]]:
    """Learns from ``patterns`` (a vote for each rule, and the number of ``texts`` with these votes) the
    share of good texts and how often good and bad ones get each vote of each rule.

    There are at most three votes to the power of the number of rules, so every round is an
    aggregate over a small table.
    """
    sums = ["sum(good)", "sum(texts)"]
    sums += [f"sum(if({rule} = {v}, {c}, 0))" for rule in RULES for v in VOTES for c in ("good", "texts")]
    share, good, bad = GOOD_TEXTS, [GOOD_VOTES] * len(RULES), [BAD_VOTES] * len(RULES)

    def rates(counts: list[float], total: float, before: Rates) -> Rates:
        return tuple((n + BELIEF_TEXTS * b) / (total + BELIEF_TEXTS) for n, b in zip(counts, before, strict=True))

    for _ in range(ROUNDS):
        weighed = patterns.selectExpr("*", f"texts * {good_probability(share, good, bad)} AS good")
        n_good, n_all, *found = (float(x or 0) for x in weighed.selectExpr(*sums).first())
        before, share = share, (n_good + BELIEF_TEXTS * GOOD_TEXTS) / (n_all + BELIEF_TEXTS)
        by_rule = [found[i : i + 6] for i in range(0, len(found), 6)]
        good = [rates(f[::2], n_good, GOOD_VOTES) for f in by_rule]
        bad = [rates([n - g for g, n in zip(f[::2], f[1::2], strict=True)], n_all - n_good, BAD_VOTES) for f in by_rule]
        if abs(share - before) < SETTLED:
            break
    return share, good, bad


def judge_texts(spark: SparkSession, docs: DataFrame, learn_from: str = "true") -> DataFrame:
    """The measures of ``text_measures``, the vote of every rule, and ``good``: the probability from
    0 to 1 that the text is good. Vote rates are learned from the texts whose measures meet the SQL
    condition ``learn_from``; leave out those that are rejected anyway, or bad texts come to mean their
    kind only. Measures are written to the shared scratch folder once, so texts
    are read once. An empty table gives an empty result."""
    path = scratch_path(spark, "text_measures")
    text_measures(docs).write.parquet(path)
    votes = spark.read.parquet(path).select("*", *[vote(rule).alias(rule) for rule in RULES])
    patterns = scratch_path(spark, "vote_patterns")
    votes.where(learn_from).groupBy(*RULES).agg(F.count(F.lit(1)).alias("texts")).coalesce(1).write.parquet(patterns)
    return votes.withColumn("good", F.expr(good_probability(*estimate(spark.read.parquet(patterns)))))
