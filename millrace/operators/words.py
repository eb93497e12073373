"""Word counting over landed word files and prose documents.

The word rule: split text at delimiter characters (comma for word files; comma and white
space for prose), drop empty tokens without trimming, lower-case with the locale-independent
Unicode mapping, and keep a token only if its first UTF-16 unit is alphabetic. The counting
plan is scan -> generate -> filter -> partial aggregate -> exchange -> final aggregate, so a
hot word is combined map-side before it crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.ordering import secondary_sort, with_position
from millrace.functions.text import (
    PROSE_DELIMITERS,
    delimiter_pattern,
    is_word,
    normalize_word,
)
from millrace.session import path_exists, scratch_path, staged
from millrace.sinks.text import read_kv_text, write_kv_text
from millrace.sources.tables import current_lines, read_current_lines, read_table, visible_lines

# Text whose words one task holds, and the length of the stretches by which files are dealt to tasks.
TEXT_PER_TASK = 16 << 20
STRETCH_BYTES = 64 << 10


def raw_tokens(df: DataFrame, text: str = "line", delimiters: str = ",", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per non-empty token of ``text`` (column ``token``), untrimmed, with ``keep`` columns."""
    exploded = df.select(*keep, F.explode(F.split(text, delimiter_pattern(delimiters), -1)).alias("token"))
    return exploded.where(F.col("token") != "")


def words(df: DataFrame, text: str = "line", delimiters: str = ",", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per kept word occurrence (column ``word``), with ``keep`` columns."""
    lowered = raw_tokens(df, text, delimiters, keep).select(*keep, normalize_word("token").alias("word"))
    return lowered.where(is_word("word"))


def count_words(word_rows: DataFrame) -> DataFrame:
    """word, cnt: occurrences per word."""
    return word_rows.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_file_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current lines of visible word files: the input of every word-file query."""
    return read_current_lines(spark, tables_dir, "text_lines", visible_only=True)


# ---------------------------------------------------------------------------------------------
# The word-count job: lines in, sorted 'word<TAB>cnt' text out, with reconciliation counters.


def run_word_count_job(lines: DataFrame, output_dir: str, delimiters: str = ",") -> dict[str, int]:
    """Count words of ``lines`` and write them as 'word<TAB>cnt' text sorted by word.

    Fails if ``output_dir`` exists. Returns the counters of the run: lines read, tokens mapped,
    tokens kept, groups and rows written. The counters travel with the data instead of in
    accumulators: every line adds one counter row (word NULL) carrying its token count, and
    the same aggregation that counts words sums them. The aggregate is staged once in the
    shared scratch folder, so a re-run task or stage cannot count anything twice and the sort
    for the output does not recompute it.
    """
    spark = lines.sparkSession
    if path_exists(spark, output_dir):
        raise FileExistsError(f"output folder {output_dir} already exists")
    src = lines.select("line")
    toks = raw_tokens(src, "line", delimiters)
    word_rows = (
        toks.select(normalize_word("token").alias("word"))
        .where(is_word("word"))
        .select("word", F.lit(1).cast("long").alias("occ"), F.lit(0).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_tokens"))
    )
    line_rows = src.select(
        F.lit(None).cast("string").alias("word"),
        F.lit(0).cast("long").alias("occ"),
        F.lit(1).cast("long").alias("n_lines"),
        F.size(F.filter(F.split("line", delimiter_pattern(delimiters), -1), lambda t: t != "")).cast("long").alias("n_tokens"),
    )
    totals = word_rows.unionByName(line_rows).groupBy("word").agg(
        F.sum("occ").alias("cnt"), F.sum("n_lines").alias("n_lines"), F.sum("n_tokens").alias("n_tokens")
    )
    staged_path = scratch_path(spark, "word_count_stage")
    totals.write.parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    counts = staged.where(F.col("word").isNotNull()).select("word", "cnt")
    write_kv_text(counts, "word", "cnt", output_dir)
    meta = staged.agg(
        F.sum(F.when(F.col("word").isNull(), F.col("n_lines"))).alias("input_lines"),
        F.sum(F.when(F.col("word").isNull(), F.col("n_tokens"))).alias("tokens"),
        F.sum(F.when(F.col("word").isNotNull(), F.col("cnt"))).alias("kept_tokens"),
        F.count(F.col("word")).alias("groups"),
    ).first()
    written = spark.read.option("lineSep", "\n").text(output_dir).count()
    return {
        "input_lines": int(meta["input_lines"] or 0),
        "tokens": int(meta["tokens"] or 0),
        "kept_tokens": int(meta["kept_tokens"] or 0),
        "groups": int(meta["groups"] or 0),
        "output_rows": int(written),
    }


def word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count of the landed word files, run as a job: written as sorted text, then read back."""
    output = scratch_path(spark, "word_count")
    run_word_count_job(word_file_lines(spark, tables_dir), output)
    return read_kv_text(spark, output, "word", "cnt")


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count of the landed word files as a lazy DataFrame (no files written)."""
    return count_words(words(word_file_lines(spark, tables_dir)))


def word_count_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of reconciliation counters for a run of the word-count job."""
    output = scratch_path(spark, "word_count_counters")
    c = run_word_count_job(word_file_lines(spark, tables_dir), output)
    row = (c["input_lines"], c["tokens"], c["kept_tokens"], c["groups"], c["output_rows"])
    return spark.createDataFrame(
        [row], "input_lines BIGINT, tokens BIGINT, kept_tokens BIGINT, groups BIGINT, output_rows BIGINT"
    )


def prose_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count of the prose documents, splitting at commas and white space."""
    docs = read_table(spark, tables_dir, "documents").select("text")
    return count_words(words(docs, "text", PROSE_DELIMITERS))


def line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-empty comma-separated token of the word files with its 1-based position in the line."""
    lines = word_file_lines(spark, tables_dir)
    nonempty = lines.select(
        "file_path",
        "line_offset",
        F.filter(F.split("line", ",", -1), lambda t: t != "").alias("toks"),
    )
    return nonempty.select(
        "file_path", "line_offset", F.posexplode("toks").alias("p", "token")
    ).select("file_path", "line_offset", (F.col("p") + 1).cast("int").alias("pos"), "token")


def words_by_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count ordered most frequent first, ties alphabetical, with a 1-based position."""
    counts = word_count(spark, tables_dir)
    return with_position(counts, [F.col("cnt").desc(), F.col("word").asc()]).select(
        "pos", "word", "cnt"
    )


def word_file_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """file_path, word, cnt: occurrences of each word in each visible word file."""
    w = words(word_file_lines(spark, tables_dir), keep=("file_path",))
    return w.groupBy("file_path", "word").agg(F.count(F.lit(1)).alias("cnt"))


def word_count_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per landed file."""
    return word_file_counts(spark, tables_dir)


def characteristic_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How characteristic each word is of each file: its share of the file's words, times the logarithm
    of how many times as many files there are as files with the word. A word found everywhere scores 0.

    Files with a word are counted from one row for each file and word, combined before the shuffle.
    """
    counts = staged(word_file_counts(spark, tables_dir), "word_file_counts")
    totals = counts.groupBy("file_path").agg(F.sum("cnt").alias("total"))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_files"))
    score = F.col("cnt") / F.col("total") * F.log(F.lit(totals.count()) / F.col("n_files"))
    return counts.join(totals, "file_path").join(spread, "word").select("file_path", "word", "cnt", "n_files", score.alias("score"))


def top_words_per_file(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k most frequent words of each file, ties by word; a secondary sort inside each file.

    Counts are combined per (file, word) first, so each window partition holds one row per
    distinct word of a file, and the rank filter lets Spark keep only the top rows per
    partition before the window shuffle.
    """
    counts = word_file_counts(spark, tables_dir)
    ranked = secondary_sort(counts, ["file_path"], [F.col("cnt").desc(), F.col("word").asc()]).where(F.col("rank") <= k)
    return ranked.select("file_path", "rank", "word", "cnt")


def document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each word, the number of files and of lines it occurs in."""
    lines = visible_lines(read_table(spark, tables_dir, "text_lines"))
    return count_files_and_lines(lines, text_tasks(lines))


def text_tasks(lines: DataFrame) -> int:
    """Tasks for work that holds the words of its lines in memory: one for each ``TEXT_PER_TASK`` bytes
    of text, and at least one for each core."""
    size = lines.agg(F.sum(F.octet_length("line").cast("long"))).first()[0] or 0
    return max(lines.sparkSession.sparkContext.defaultParallelism, -(-size // TEXT_PER_TASK))


def count_files_and_lines(lines: DataFrame, tasks: int) -> DataFrame:
    """word, n_files, n_lines of delivered lines, of which the current copies count.

    A stretch of a file stays together, so that its lines are combined to one row per word before
    the next shuffle, and a long file is still spread. Both shuffles make ``tasks`` parts, however
    well their rows compress, so what a task holds doesn't grow with the table.
    """
    stretches = lines.withColumn("stretch", F.floor(F.col("line_offset") / STRETCH_BYTES)).repartition(tasks, "file_path", "stretch")
    current = current_lines(stretches, "stretch")
    tokens = F.transform(F.split("line", delimiter_pattern(","), -1), normalize_word)
    once = current.select("file_path", "stretch", F.explode(F.array_distinct(tokens)).alias("word")).where(is_word("word"))
    per_stretch = once.groupBy("word", "file_path", "stretch").agg(F.count(F.lit(1)).alias("n_lines"))
    per_file = per_stretch.repartition(tasks, "word", "file_path").groupBy("word", "file_path").agg(F.sum("n_lines").alias("n_lines"))
    return per_file.groupBy("word").agg(F.count(F.lit(1)).alias("n_files"), F.sum("n_lines").alias("n_lines"))


def word_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inverted index: each word with the sorted list of distinct files that contain it.

    Pairs are made distinct first (combined map-side), so only one entry per (word, file)
    crosses the shuffle; the list itself is the result, so a word found in every file gets a
    list of every file.
    """
    w = words(word_file_lines(spark, tables_dir), keep=("file_path",))
    pairs = w.select("word", "file_path").distinct()
    return pairs.groupBy("word").agg(
        F.array_sort(F.collect_list("file_path")).alias("files"),
        F.count(F.lit(1)).alias("n_files"),
    )


def new_words_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each word first landed: earliest landing time of any delivered row containing it."""
    lines = read_table(spark, tables_dir, "text_lines")
    w = words(visible_lines(lines), keep=("landed_at",))
    first = w.groupBy("word").agg(F.min("landed_at").alias("first_landed_at"))
    return first.withColumn("first_day", F.to_date("first_landed_at"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the queries above, over the tables registered as views.

_VISIBLE = "NOT regexp_matches(regexp_extract(file_path, '[^/]*$'), '^[_.]')"
_CURRENT_VISIBLE = (
    "SELECT file_path, line_offset, arg_max(line, landed_at) AS line, max(landed_at) AS landed_at "
    f"FROM text_lines WHERE {_VISIBLE} GROUP BY file_path, line_offset"
)
# DuckDB lower-cases U+0130 to a plain 'i'; the Unicode default mapping gives 'i' + U+0307.
_LOWER = "lower(replace({0}, chr(304), 'i' || chr(775)))"
# Alphabetic first character: letters, letter numbers and the circled letters, below U+10000.
_IS_WORD = "regexp_matches({0}, '^[\\p{{L}}\\p{{Nl}}\\x{{24B6}}-\\x{{24E9}}]') AND unicode({0}) < 65536"

WORD_TOKENS_SQL = f"""
WITH cur AS ({_CURRENT_VISIBLE}),
tok AS (SELECT file_path, line_offset, landed_at, unnest(string_split(line, ',')) AS token FROM cur),
low AS (SELECT file_path, line_offset, landed_at, {_LOWER.format('token')} AS word FROM tok WHERE token <> '')
SELECT * FROM low WHERE {_IS_WORD.format('word')}
"""

WORD_COUNT_SQL = f"""
WITH w AS ({WORD_TOKENS_SQL})
SELECT word, count(*)::BIGINT AS cnt FROM w GROUP BY word
"""

PROSE_WORD_COUNT_SQL = f"""
WITH tok AS (SELECT unnest(regexp_split_to_array(text, '[, \\t\\r\\n\\f]')) AS token FROM documents),
low AS (SELECT {_LOWER.format('token')} AS word FROM tok WHERE token <> '')
SELECT word, count(*)::BIGINT AS cnt FROM low WHERE {_IS_WORD.format('word')} GROUP BY word
"""

LINE_TOKENS_SQL = f"""
WITH cur AS ({_CURRENT_VISIBLE}),
arr AS (SELECT file_path, line_offset, list_filter(string_split(line, ','), lambda t: t <> '') AS toks FROM cur)
SELECT file_path, line_offset, generate_subscripts(toks, 1)::INT AS pos, unnest(toks) AS token FROM arr
"""

WORDS_BY_FREQUENCY_SQL = f"""
WITH c AS ({WORD_COUNT_SQL})
SELECT row_number() OVER (ORDER BY cnt DESC, word)::BIGINT AS pos, word, cnt FROM c
"""

WORD_COUNT_BY_FILE_SQL = f"""
WITH w AS ({WORD_TOKENS_SQL})
SELECT file_path, word, count(*)::BIGINT AS cnt FROM w GROUP BY file_path, word
"""

CHARACTERISTIC_WORDS_SQL = f"""
WITH c AS ({WORD_COUNT_BY_FILE_SQL}),
t AS (SELECT *, sum(cnt) OVER (PARTITION BY file_path) AS total, count(*) OVER (PARTITION BY word) AS n_files,
             (SELECT count(DISTINCT file_path) FROM c) AS all_files FROM c)
SELECT file_path, word, cnt, n_files::BIGINT AS n_files, cnt::DOUBLE / total * ln(all_files::DOUBLE / n_files) AS score FROM t
"""

TOP_WORDS_PER_FILE_SQL = f"""
WITH c AS ({WORD_COUNT_BY_FILE_SQL}),
r AS (SELECT file_path, word, cnt, row_number() OVER (PARTITION BY file_path ORDER BY cnt DESC, word) AS rank FROM c)
SELECT file_path, rank::INT AS rank, word, cnt FROM r WHERE rank <= 3
"""

DOCUMENT_FREQUENCY_SQL = f"""
WITH w AS ({WORD_TOKENS_SQL})
SELECT word, count(DISTINCT file_path)::BIGINT AS n_files,
       count(DISTINCT (file_path, line_offset))::BIGINT AS n_lines
FROM w GROUP BY word
"""

WORD_FILE_INDEX_SQL = f"""
WITH w AS ({WORD_TOKENS_SQL})
SELECT word, list_sort(list(DISTINCT file_path)) AS files,
       count(DISTINCT file_path)::BIGINT AS n_files
FROM w GROUP BY word
"""

NEW_WORDS_BY_DAY_SQL = f"""
WITH tok AS (SELECT landed_at, unnest(string_split(line, ',')) AS token FROM text_lines WHERE {_VISIBLE}),
low AS (SELECT landed_at, {_LOWER.format('token')} AS word FROM tok WHERE token <> '')
SELECT word, min(landed_at) AS first_landed_at, min(landed_at)::DATE AS first_day
FROM low WHERE {_IS_WORD.format('word')} GROUP BY word
"""

WORD_COUNT_COUNTERS_SQL = f"""
WITH cur AS ({_CURRENT_VISIBLE}),
tok AS (SELECT unnest(string_split(line, ',')) AS token FROM cur),
ne AS (SELECT {_LOWER.format('token')} AS word FROM tok WHERE token <> ''),
kept AS (SELECT word FROM ne WHERE {_IS_WORD.format('word')})
SELECT (SELECT count(*) FROM cur)::BIGINT AS input_lines,
       (SELECT count(*) FROM ne)::BIGINT AS tokens,
       (SELECT count(*) FROM kept)::BIGINT AS kept_tokens,
       (SELECT count(DISTINCT word) FROM kept)::BIGINT AS groups,
       (SELECT count(DISTINCT word) FROM kept)::BIGINT AS output_rows
"""

KV_TEXT_SINK_SQL = f"SELECT word || chr(9) || cnt::VARCHAR AS line FROM ({WORD_COUNT_SQL})"
