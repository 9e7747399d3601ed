"""Rule-based quality filter whose limits adapt to each language and source.

Fixed cut-offs that suit one source reject good text of another.  Here every
(language, source) group gets its own limits, read from mergeable quantile
sketches of the group's own documents.  Groups with too few documents use the
merged sketches of their language, or of the whole table.  Everything runs as
built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.llm.text import WORD, let, words
from fieldbook.sources.tables import read_table
from fieldbook.sources.workspace import fresh_dir

SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

#: Documents a group needs before its own sketches set its limits.
GROUP_MIN_DOCS = 200

#: Each rule: the measured share and the least distance its limit keeps from the median.
RULES = {"symbol_share": 0.05, "dup_line_share": 0.35, "repeat_share": 0.25, "upper_share": 0.15, "word_length": 3.0, "shortness": 3.0}

#: A limit lies this many times the distance from the lower quartile to the median above the median.
#: The upper half takes no part, so poor documents can't raise it while they are fewer than half.
FENCE = 9.0


def _repeated_words(found: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text."""
    hashes = F.transform(found, lambda w: F.xxhash64(w))

    def windows(h: Column) -> Column:
        at = F.sequence(F.lit(0), F.size(h) - 3)
        return F.sort_array(
            F.transform(at, lambda i: F.struct(F.xxhash64(F.get(h, i), F.get(h, i + 1), F.get(h, i + 2)).alias("h"), i.alias("i")))
        )

    def repeats(s: Column) -> Column:
        twice = F.filter(
            s,
            lambda x, j: F.coalesce(x["h"] == F.get(s, j - 1)["h"], F.lit(False))
            | F.coalesce(x["h"] == F.get(s, j + 1)["h"], F.lit(False)),
        )
        return F.sort_array(F.transform(twice, lambda x: x["i"]))

    def covered(p: Column) -> Column:
        steps = F.transform(p, lambda i, j: F.coalesce(F.least(F.get(p, j + 1) - i, F.lit(3)), F.lit(3)))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    return let(hashes, lambda h: F.when(F.size(h) < 3, F.lit(0)).otherwise(let(windows(h), lambda s: let(repeats(s), covered))))


def measure(docs: DataFrame) -> DataFrame:
    """Add the column ``m``: counts over each whole text.

    Its fields are ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines``,
    ``n_dup_lines``, ``n_repeat_words`` and ``n_upper``.  Null text counts as
    empty, with zeros throughout.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def occurrences(one_of: str) -> Column:
        return (F.size(F.split(text, one_of)) - 1).cast("long")

    def by_words(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
        )

    def by_lines(x: Column) -> Column:
        return F.struct(
            F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")
        )

    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    parts = F.struct(let(words(text), by_words).alias("w"), let(lines, by_lines).alias("l"))
    counts = let(
        parts,
        lambda p: F.struct(
            *(p["w"][c].alias(c) for c in ("n_words", "word_chars", "n_repeat_words")),
            *(p["l"][c].alias(c) for c in ("n_lines", "n_dup_lines")),
            occurrences(SYMBOLS).alias("n_symbols"),
            occurrences("[A-Z]").alias("n_upper"),
        ),
    )
    return docs.withColumn("m", counts)


def _rates(m: Column) -> dict[str, Column]:
    """The measured value of each rule; zero for texts without words."""

    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(m[part].cast("double"), m[whole]), F.lit(0.0))

    return {
        "symbol_share": share("n_symbols", "word_chars"),
        "dup_line_share": share("n_dup_lines", "n_lines"),
        "repeat_share": share("n_repeat_words", "n_words"),
        "upper_share": share("n_upper", "word_chars"),
        "word_length": share("word_chars", "n_words"),
        "shortness": -F.log1p(m["n_words"]),
    }


def base_failed(m: Column) -> Column:
    """Too short, or mostly made of repeated word windows."""
    return (m["n_words"] < MIN_WORDS) | mostly_repeated(m)


def mostly_repeated(m: Column) -> Column:
    return 100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"]


def group_limits(measured: DataFrame) -> DataFrame:
    """One row per (lang, source) with the upper limit of each rule.

    Only documents that pass the base rules feed the sketches.  Sketches are
    built per group with map-side aggregation, then merged per language and
    over everything for groups below ``GROUP_MIN_DOCS``.
    """
    m = F.col("m")
    passed = measured.select("lang", "source", base_failed(m).alias("bad"), *(v.alias(k) for k, v in _rates(m).items()))
    # A conditional value, not a filter: groups without a passing document keep a row too.
    own = passed.groupBy("lang", "source").agg(
        F.count_if(~F.col("bad")).alias("n"),
        *(F.kll_sketch_agg_double(F.when(~F.col("bad"), F.col(k))).alias(k) for k in RULES),
    ).checkpoint()
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(k).alias(k) for k in RULES)]
    by_lang = own.groupBy("lang").agg(*merged).select(F.col("lang").alias("l_lang"), F.struct("n", *RULES).alias("by_lang"))
    overall = own.agg(*merged).select(F.struct("n", *RULES).alias("overall"))
    # The one-row table of overall sketches is joined on a constant.
    chosen = (
        own.select("lang", "source", F.struct("n", *RULES).alias("own"))
        .join(by_lang, F.col("lang").eqNullSafe(F.col("l_lang")), "left")
        .join(F.broadcast(overall), F.lit(True))
        .withColumn(
            "s",
            F.when(F.col("own.n") >= GROUP_MIN_DOCS, F.col("own"))
            .when(F.col("by_lang.n") >= GROUP_MIN_DOCS, F.col("by_lang"))
            .otherwise(F.col("overall")),
        )
    )

    def limit(rule: str, least: float) -> Column:
        low, middle = (F.kll_sketch_get_quantile_double(F.col("s")[rule], F.lit(q)) for q in (0.25, 0.5))
        return F.when(F.col("s.n") > 0, middle + F.greatest(FENCE * (middle - low), F.lit(least)))

    limits = chosen.select(
        F.col("lang").alias("g_lang"), F.col("source").alias("g_source"), F.struct(*(limit(k, v).alias(k) for k, v in RULES.items())).alias("limits")
    )
    # As a file its size is known, so that Spark joins it without a shuffle while it is small.
    path = fresh_dir(measured.sparkSession, "quality-limits")
    limits.write.parquet(path)
    return measured.sparkSession.read.parquet(path)


def judge(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``broken`` (names of the adaptive rules exceeded) and ``kept``."""
    m = F.col("m")
    joined = measured.join(
        limits, F.col("lang").eqNullSafe(F.col("g_lang")) & F.col("source").eqNullSafe(F.col("g_source")), "left"
    )
    over = F.array_compact(F.array(*(F.when(v > F.col("limits")[k], F.lit(k)) for k, v in _rates(m).items())))
    return (
        joined.withColumn("base_failed", base_failed(m))
        .withColumn("broken", over)
        .withColumn("kept", ~F.col("base_failed") & (F.size("broken") == 0))
        .drop("g_lang", "g_source", "limits")
    )


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents within their group's limits, columns unchanged.

    How short a text may be depends on its group too, instead of a fixed number
    of words.  Texts without words, null ones included, and texts mostly made of
    repeated word windows always go.  Rows that repeat stay or go together.
    """
    own = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), "text", "lang", "source")
    # Written once: measuring a text costs far more than reading it again.
    path = fresh_dir(docs.sparkSession, "measured")
    measure(own).drop("text").write.parquet(path)
    measured = docs.sparkSession.read.parquet(path)
    m = F.col("m")
    good = judge(measured, group_limits(measured)).where((F.size("broken") == 0) & (m["n_words"] > 0) & ~mostly_repeated(m))
    return good.select("row.*")


def quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = read_table(spark, tables, "documents")
    measured = measure(docs.select("doc_id", "text", "lang", "source")).drop("text").checkpoint()
    m = F.col("m")
    return judge(measured, group_limits(measured)).select(
        "doc_id", *(m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        "base_failed", "kept", "broken",
    )
