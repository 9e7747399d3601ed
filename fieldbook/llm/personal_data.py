"""Personal data found by fixed formats and by boosted trees over looser candidates.

Fixed patterns with their own validity rules give the base spans.  Looser
patterns propose further candidates, such as a number inside a longer run of
digits that fails as a whole.  Gradient-boosted trees judge these by format
and context.  They learn from base spans, as they stand and rewritten into the
looser formats, and from numbers that fail a check or go on beyond the
candidate.  A threshold calibrated for precision decides which candidates are
added.  The
trees become a SQL expression, so finding and redacting are one projection.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.llm.text import let
from fieldbook.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

#: Base formats.  Possessive repeats match what greedy ones would, without backtracking on long runs.
BASE = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: Looser formats for further candidates, tried wherever the text holds enough digits or an at sign.
LOOSE = {
    "email": r"[A-Za-z0-9._%+-]++\x20?(?:@|\[at\]|\(at\))\x20?[A-Za-z0-9-]++(?:\x20?(?:\.|\[dot\]|\(dot\))\x20?[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![0-9])[0-9]{4}(?:[\x20-]?[0-9]{4}){2}[\x20-]?[0-9]{3,4}(?![0-9])",
    "phone": r"(?:\+[0-9]{1,3}[\x20.-]?)?(?:\([0-9]{2,4}\)|(?<![0-9])[0-9]{2,4})[\x20.-]?[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
}
#: Cheap tests that every match of a pattern passes; the pattern is tried only where its test holds.
BASE_NEEDS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){11}", "phone": r"\+[0-9]"}
LOOSE_NEEDS = {"email": r"@|[\[(]at[\])]", "ip": r"[0-9]\.[0-9]", "card": "[0-9]{4}", "phone": r"[0-9]{3}[\x20.-][0-9]{4}"}

FEATURES = ("kind", "chars", "digits", "valid", "plus", "brackets", "separators", "before", "after")
MIN_PRECISION = 0.98


def _matches(text: Column, pattern: str, needed: str) -> Column:
    """(start, end, found) of all matches; positions count code points, the end excluded."""

    def placed(hits: Column) -> Column:
        def one(gaps: Column) -> Column:
            def total(parts: Column, n: Column) -> Column:
                return F.aggregate(F.slice(parts, F.lit(1), n), F.lit(0), lambda a, x: a + F.char_length(x))

            def span(hit: Column, i: Column) -> Column:
                start = total(gaps, i + 1) + total(hits, i)
                return let(start, lambda s: F.struct(s.alias("start"), (s + F.char_length(hit)).alias("end"), hit.alias("found")))

            return F.transform(hits, span)

        return F.when(F.size(hits) > 0, let(F.split(text, pattern, -1), one))

    none = F.array().cast("array<struct<start:int,end:int,found:string>>")
    hits = F.when(text.rlike(needed), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    return F.coalesce(let(hits, placed), none)


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _luhn(found: Column) -> Column:
    """Whether the digits pass the check-digit rule: every second digit from the right counts double."""
    doubled = F.transform(
        F.split(F.reverse(_digits(found)), ""),
        lambda c, i: let(c.cast("int") * (1 + i % 2), lambda n: F.when(n > 9, n - 9).otherwise(n)),
    )
    return F.aggregate(doubled, F.lit(0), lambda a, n: a + F.coalesce(n, F.lit(0))) % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    if kind == "ip":
        return found.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")
    if kind == "card":
        return F.char_length(_digits(found)).between(12, 19) & _luhn(found)
    if kind == "phone":
        return F.char_length(_digits(found)).between(9, 15)
    return F.lit(True)


def _spans(text: Column, patterns: dict[str, str], strict: bool) -> Column:
    """Spans (start, order, end, found) of all kinds by start, then kind as listed."""
    found, needs = [], BASE_NEEDS if patterns is BASE else LOOSE_NEEDS
    for order, kind in enumerate(KINDS):
        hits = _matches(text, patterns[kind], needs[kind])
        if strict:
            hits = F.filter(hits, lambda h: _valid(kind, h["found"]))
        found.append(F.transform(hits, lambda h: F.struct(h["start"], F.lit(order).alias("order"), h["end"], h["found"])))
    return F.array_sort(F.concat(*found))


def _features(text: Column, s: Column) -> dict[str, Column]:
    """Format and context of a candidate span, as numbers."""
    valid = F.lit(0)
    for order, kind in enumerate(KINDS):
        valid = F.when((s["order"] == order) & _valid(kind, s["found"]), 1).otherwise(valid)

    def near(c: Column, number: str) -> Column:
        return F.when(c.rlike(number), 2).when(c.rlike(r"\w"), 1).otherwise(0)

    values = {
        "kind": s["order"],
        "chars": F.char_length(s["found"]),
        "digits": F.char_length(_digits(s["found"])),
        "valid": valid,
        "plus": F.startswith(s["found"], F.lit("+")).cast("int"),
        "brackets": s["found"].rlike(r"[()]").cast("int"),
        "separators": F.char_length(F.regexp_replace(s["found"], r"[^\x20.-]", "")),
        "before": near(F.substring(text, F.greatest(s["start"] - 1, F.lit(1)), F.least(s["start"], F.lit(2))), "[0-9][.-]?$"),
        "after": near(F.substring(text, s["end"] + 1, F.lit(2)), "^[.-]?[0-9]"),
    }
    return {k: v.cast("double") for k, v in values.items()}


def _overlaps(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


class SpanModel:
    """Boosted trees as a column expression, with the score from which a candidate counts."""

    def __init__(self, trees: list[tuple[float, str]], threshold: float):
        self.trees, self.threshold = trees, threshold

    def score(self, features: dict[str, Column]) -> Column:
        def tree(lines: list[str], f: Column) -> Column:
            line = lines.pop(0).strip()
            if line.startswith("Predict"):
                return F.lit(float(line.split(":")[1]))
            at, limit = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
            low = tree(lines, f)
            lines.pop(0)  # the matching "Else"
            return F.when(f[FEATURES[int(at)]] <= float(limit), low).otherwise(tree(lines, f))

        def total(f: Column) -> Column:
            margin = sum((F.lit(w) * tree(text.splitlines(), f) for w, text in self.trees), F.lit(0.0))
            return 1 / (1 + F.exp(-2 * margin))

        return let(F.struct(*(v.alias(k) for k, v in features.items())), total)


def _trees(model: GBTClassificationModel) -> list[tuple[float, str]]:
    """Weight and printed rules of each tree."""
    return [(float(w), t.toDebugString.split("\n", 1)[1].rstrip()) for w, t in zip(model.treeWeights, model.trees, strict=True)]


def _loosely(s: Column) -> Column:
    """A base span as people also write it: phones without country code, addresses spelled out."""
    spelled = F.replace(F.replace(s["found"], F.lit("@"), F.lit(" [at] ")), F.lit("."), F.lit(" [dot] "))
    local = F.regexp_replace(s["found"], r"^\+[0-9]{1,3}[\x20.-]?(?=[(0-9])", "")
    return F.when(s["order"] == KINDS.index("email"), spelled).when(s["order"] == KINDS.index("phone"), local).otherwise(s["found"])


def _examples(docs: DataFrame) -> DataFrame:
    """Features, ``label`` and ``h``, a hash of the surroundings, of candidates whose nature is known.

    Base spans count as personal data, both as written and in a looser format.
    Candidates apart from them count as other data if they fail their kind's
    check or are part of a longer number.  All others are left out: that the
    base formats don't cover them says nothing about them.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    likely = docs.select(text.alias("text")).where(F.col("text").rlike("|".join([*BASE_NEEDS.values(), *LOOSE_NEEDS.values()])))
    spans = likely.select("text", _spans(F.col("text"), BASE, True).alias("base"), _spans(F.col("text"), LOOSE, False).alias("loose"))

    def placed(b: Column, found: Column) -> Column:
        """The span with its surroundings, and where it stands in them."""
        first = F.greatest(b["start"] - 20, F.lit(0))
        before, after = F.substring(F.col("text"), first + 1, b["start"] - first), F.substring(F.col("text"), b["end"] + 1, F.lit(20))
        start = b["start"] - first
        return F.struct(F.concat(before, found, after).alias("text"), b["order"].alias("order"), start.alias("start"), (start + F.char_length(found)).alias("end"))

    written = F.flatten(F.transform("base", lambda b: F.array(placed(b, b["found"]), placed(b, _loosely(b)))))
    known = spans.select(F.explode(written).alias("b")).select("b", F.col("b.text").alias("text"))
    own = F.filter(_spans(F.col("text"), LOOSE, False), lambda s: (s["order"] == F.col("b.order")) & _overlaps(s, F.col("b")))
    good = known.select("text", F.explode(own).alias("s"))
    apart = F.filter("loose", lambda s: ~F.exists("base", lambda b: _overlaps(b, s)))
    other = spans.select("text", F.explode(apart).alias("s"))

    def described(rows: DataFrame, label: float) -> DataFrame:
        around = F.xxhash64(F.substring(F.col("text"), F.greatest(F.col("s.start") - 20, F.lit(1)), F.lit(60)), "s.start")
        features = _features(F.col("text"), F.col("s"))
        return rows.select(*(v.alias(k) for k, v in features.items()), F.lit(label).alias("label"), around.alias("h"))

    return described(good, 1.0).union(described(other, 0.0).where("valid = 0 OR before = 2 OR after = 2"))


def learn(docs: DataFrame) -> SpanModel | None:
    """Trees that tell personal data in loose formats from other numbers.

    They learn from every example in the corpus.  Examples with equal features
    are counted first and enter as one row with that weight, so training stays
    small however large the corpus is.  None where the corpus has no examples
    of both sorts; then only base spans are found.
    """
    each = _examples(docs).distinct()  # else a passage that many documents share would outweigh all others
    rows = each.groupBy(*FEATURES, "label", (F.col("h") % 4 == 0).alias("held_out")).agg(F.count("*").cast("double").alias("weight")).checkpoint()
    if rows.select("label").distinct().count() < 2:
        return None
    train, test = rows.where("NOT held_out"), rows.where("held_out")
    if train.select("label").distinct().count() < 2:
        train = test = rows
    ready = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(train).select("features", "label", "weight")
    model = SpanModel(_trees(GBTClassifier(maxIter=8, maxDepth=3, seed=5, weightCol="weight").fit(ready)), 1.0)
    score = F.round(model.score({k: F.col(k) for k in FEATURES}), 2)
    totals = F.sum("weight").alias("n"), F.sum(F.col("label") * F.col("weight")).alias("hits")
    counts = test.groupBy(score.alias("score")).agg(*totals).orderBy(F.desc("score")).collect()
    n = hits = 0
    for row in counts:  # at most 101 rows
        n, hits = n + row["n"], hits + row["hits"]
        if hits >= MIN_PRECISION * n:
            model.threshold = max(0.5, row["score"])
    return model


def with_spans(docs: DataFrame, model: SpanModel | None) -> DataFrame:
    """Add ``base`` and ``spans``, arrays of (start, order, end, found); null text is empty.

    ``spans`` holds the base spans and the candidates that the trees accept
    and that overlap neither a base span nor an earlier candidate.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    if model is None:
        return docs.withColumn("base", _spans(text, BASE, True)).withColumn("spans", F.col("base"))

    def both(base: Column) -> Column:
        new = F.filter(
            _spans(text, LOOSE, False),
            lambda s: ~F.exists(base, lambda b: _overlaps(b, s)) & (model.score(_features(text, s)) >= model.threshold - 0.005),
        )
        alone = let(new, lambda n: F.filter(n, lambda s: ~F.exists(n, lambda o: (o < s) & _overlaps(o, s))))
        return F.struct(base.alias("base"), F.array_sort(F.concat(base, alone)).alias("spans"))

    found = docs.withColumn("found", let(_spans(text, BASE, True), both))
    return found.withColumn("base", F.col("found.base")).withColumn("spans", F.col("found.spans")).drop("found")


def _listed(spans: Column) -> Column:
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["order"]), s["start"], s["end"])), ",")


def redact(docs: DataFrame, model: SpanModel | None) -> DataFrame:
    """The documents with every span replaced by its kind in brackets, columns unchanged.

    Overlapping spans are replaced as one, under the kind of the first.  Null
    text stays null.
    """
    names = F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS))
    columns = docs.columns
    text = F.col("text")

    def cut(spans: Column) -> Column:
        start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

        def add(a: Column, s: Column) -> Column:
            more = F.concat(a["done"], F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.get(names, s["order"]))
            return F.struct(F.when(s["start"] >= a["at"], more).otherwise(a["done"]).alias("done"), F.greatest(a["at"], s["end"]).alias("at"))

        return F.aggregate(spans, start, add, lambda a: F.concat(a["done"], F.substring(text, a["at"] + 1, F.char_length(text))))

    own = docs.select(F.struct(*(F.col(f"`{c}`") for c in columns)).alias("row"), "text")
    clean = F.when(F.size("spans") > 0, cut(F.col("spans"))).otherwise(text)
    found = with_spans(own, model).select("row", clean.alias("clean"))
    return found.select(*((F.col("clean") if c == "text" else F.col("row")[c]).alias(c) for c in columns))


def personal_data_report(spark: SparkSession, tables: str) -> DataFrame:
    """Number and place of the personal data in every document."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")

    def number(order: int) -> Column:
        return F.size(F.filter("base", lambda s: s["order"] == order)).cast("long")

    return with_spans(docs, learn(docs)).select(
        "doc_id",
        *(number(i).alias(f"n_{k}") for i, k in enumerate(KINDS)),
        F.sha2(_listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
