"""Word counting: the token rule on built rows, and each query against its reference SQL."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace.operators import words as W
from tests.conftest import ODD, SMALL, assert_same

QUERIES = [
    (W.word_count_job, W.WORD_COUNT_SQL),
    (W.word_count, W.WORD_COUNT_SQL),
    (W.prose_word_count, W.PROSE_WORD_COUNT_SQL),
    (W.line_tokens, W.LINE_TOKENS_SQL),
    (W.words_by_frequency, W.WORDS_BY_FREQUENCY_SQL),
    (W.word_count_by_file, W.WORD_COUNT_BY_FILE_SQL),
    (W.top_words_per_file, W.TOP_WORDS_PER_FILE_SQL),
    (W.document_frequency, W.DOCUMENT_FREQUENCY_SQL),
    (W.word_file_index, W.WORD_FILE_INDEX_SQL),
    (W.new_words_by_day, W.NEW_WORDS_BY_DAY_SQL),
    (W.word_count_counters, W.WORD_COUNT_COUNTERS_SQL),
]


@pytest.mark.parametrize("tables_dir", [SMALL, ODD], ids=["small", "odd"])
@pytest.mark.parametrize("query,sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
def test_query_matches_reference_sql(spark, query, sql, tables_dir):
    assert_same(query(spark, tables_dir), sql, tables_dir)


# Token edge cases: what the word rule emits for each built line.
TOKEN_CASES = [
    ("", []),
    (",,Oak,,OAK,", ["oak", "oak"]),
    ("oak, elm,ash ", ["oak", "ash "]),
    ("red oak", ["red oak"]),
    ("4x,x4,_x,x!", ["x4", "x!"]),
    ("Été,中,Ⅷ,ⓐ", ["été", "中", "ⅷ", "ⓐ"]),
    ("\U00010400x,x\U00010400", ["x\U00010428"]),
    ("﻿ab,ab", ["ab"]),
    ("İx", ["i̇x"]),
]


def test_token_rule(spark):
    rows = [(i, line) for i, (line, _) in enumerate(TOKEN_CASES)]
    df = spark.createDataFrame(rows, "id INT, line STRING")
    got = {}
    for r in W.words(df, keep=("id",)).collect():
        got.setdefault(r.id, []).append(r.word)
    for i, (_, want) in enumerate(TOKEN_CASES):
        assert sorted(got.get(i, [])) == sorted(want), TOKEN_CASES[i]


def test_committed_example_output_is_byte_identical(spark, scratch):
    # Three identical lines of seventeen comma-joined words, as in the classic example input.
    line = "Hi,How,are,you,How,is,your,family,How,are,you,feeling,today,Wish,you,good,luck"
    df = spark.createDataFrame([(line,)] * 3, "line STRING")
    out = f"{scratch}/fx1"
    counters = W.run_word_count_job(df, out)
    text = "".join(open(p, encoding="utf-8").read() for p in sorted(__import__("glob").glob(out + "/part-*")))
    expected = {"how": 9, "you": 9, "are": 6}
    for w in ["family", "feeling", "good", "hi", "is", "luck", "today", "wish", "your"]:
        expected[w] = 3
    assert text == "".join(f"{w}\t{c}\n" for w, c in sorted(expected.items()))
    assert counters == {"input_lines": 3, "tokens": 51, "kept_tokens": 51, "groups": 12, "output_rows": 12}


def test_job_refuses_existing_output(spark, scratch):
    df = spark.createDataFrame([("a,b",)], "line STRING")
    out = f"{scratch}/refuse"
    W.run_word_count_job(df, out)
    with pytest.raises(Exception):
        W.run_word_count_job(df, out)


def test_word_count_plan_combines_before_shuffle(spark):
    plan = W.word_count(spark, SMALL)._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan
    assert "Python" not in plan


def test_document_frequency_takes_more_tasks_for_more_text(spark, scratch, monkeypatch):
    monkeypatch.setattr(W, "TEXT_PER_TASK", 10)
    long_file = [("/in/long.txt", at * 50_000, f"Oak,oak,w{at}", 1) for at in range(20)]
    again = [("/in/long.txt", 0, "elm,oak", 2), ("/in/long.txt", 0, "elm,oak", 2), ("/in/short.txt", 0, ",OAK,7,,elm", 1), ("/in/_part.txt", 0, "oak", 1)]
    rows = spark.createDataFrame(long_file + again, "file_path STRING, line_offset BIGINT, line STRING, day INT")
    rows = rows.withColumn("landed_at", F.make_date(F.lit(2026), F.lit(1), "day").cast("timestamp_ntz")).drop("day")
    rows.write.parquet(f"{scratch}/frequency/text_lines.parquet")
    found = W.document_frequency(spark, f"{scratch}/frequency")
    counts = {r.word: (r.n_files, r.n_lines) for r in found.collect()}
    assert counts == {"oak": (2, 21), "elm": (2, 2), **{f"w{at}": (1, 1) for at in range(1, 20)}}
    # Every shuffle of single words of a file has at least a part for each 10 bytes of visible text.
    plan = found._jdf.queryExecution().executedPlan().toString()
    parts = re.findall(r"hashpartitioning\((?:[^()]*file_path[^()]*), (\d+)\)", plan)
    text = sum(len(line) for path, _, line, _ in long_file + again if "_part" not in path)
    assert parts and all(int(n) >= text / 10 > 8 for n in parts)


def test_position_is_dense_and_ordered(spark):
    from millrace.functions.ordering import with_position

    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") * 7919 % 5000).alias("k"), F.lit("x").alias("v")
    )
    got = [(r.pos, r.k) for r in with_position(df, ["k"]).collect()]
    assert sorted(got) == [(i + 1, i) for i in range(5000)]


def test_position_without_exchange_reuse(spark):
    # Without shared exchanges each use of the sorted rows is planned separately.
    from millrace.functions.ordering import with_position

    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        df = spark.range(0, 3000, numPartitions=5).select((F.col("id") * 31 % 3000).alias("k"))
        got = [(r.pos, r.k) for r in with_position(df, ["k"]).collect()]
        assert sorted(got) == [(i + 1, i) for i in range(3000)]
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def _python_words(line: str) -> list[str]:
    import regex

    out = []
    for token in line.split(","):
        if not token:
            continue
        word = token.lower()
        first = word[0]
        if ord(first) <= 0xFFFF and regex.match(r"\p{Alphabetic}", first):
            out.append(word)
    return out


# Characters whose case mapping and alphabetic property agree across Unicode versions: ASCII
# letters and digits, accented and Greek letters (no final-sigma case), CJK, a roman numeral,
# a circled letter, a full-width letter, a letter above U+FFFF and a few separators.
_ALPHABET = list("aAbBzZ09 _!.-") + list("éÉüßαΑωΩ中ⅷⅧⓐⒶＦｆ​﻿") + ["\U00010400", ","]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(_ALPHABET), max_size=30), min_size=1, max_size=20))
def test_word_rule_matches_python_model(spark, lines):
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "id INT, line STRING")
    got: dict[int, list[str]] = {}
    for r in W.words(df, keep=("id",)).collect():
        got.setdefault(r.id, []).append(r.word)
    for i, line in enumerate(lines):
        assert sorted(got.get(i, [])) == sorted(_python_words(line)), line


def test_sorted_output_spans_part_files_in_byte_order(spark, scratch):
    import glob

    # Made-up words, with non-ASCII and supplementary characters, whose byte order differs
    # from a naive code-unit order.
    vocab = ["b", "a", "é", "z", "中", "ａ", "x\U00010428", "ab", "aa", "Ω"] + [f"w{i:04d}" for i in range(2000)]
    df = spark.createDataFrame([(",".join(vocab[i::7]),) for i in range(7)], "line STRING").repartition(5)
    out = f"{scratch}/sorted_parts"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        W.run_word_count_job(df, out)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    parts = sorted(glob.glob(out + "/part-*"))
    assert len(parts) > 1
    keys = [line.split("\t")[0] for p in parts for line in open(p, encoding="utf-8").read().splitlines()]
    assert keys == sorted(keys, key=lambda k: k.encode("utf-8"))
    assert len(keys) == len(set(vocab))
