"""Personal data in texts: strict patterns, and boosted trees over loose candidates.

Strict patterns find e-mail addresses, IP addresses, card numbers and phone
numbers.  Loose generators propose everything that resembles one, overlaps
included: ``name (at) host (dot) org``, ``10[.]0[.]0[.]1``, numbers without a
country code.  Boosted trees, taught by labelled examples of such disguises and
of look-alikes (dates, prices, order numbers), weigh the format and context of
each candidate and add those that reach a calibrated threshold.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import cut_lineage
from tillroll.llm.personal_data_examples import labelled_examples

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "[A-Za-z0-9._%+-]"
# Possessive repeats, look-behinds and the least length of a card number only
# spare hopeless attempts: the valid matches are those of the plain patterns.
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?+[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
_AT, _DOT = r"(?:@|[(\[{]at[)\]}])", r"(?:\.| \. | ?[(\[{](?:\.|dot)[)\]}] ?)"
CANDIDATES = {
    "email": rf"(?<!{_LOCAL}){_LOCAL}++ ?+{_AT} ?+[A-Za-z0-9-]++(?:{_DOT}[A-Za-z0-9-]++)++",
    "ip": rf"(?<![0-9A-Za-z.])[0-9]{{1,3}}+(?:{_DOT}[0-9]{{1,3}}+){{3}}(?![0-9A-Za-z])",
    "card": r"(?<![0-9A-Za-z])[0-9]{4}+(?:[\x20._/-]{1,3}+[0-9]{2,7}+){2,4}+(?![0-9A-Za-z])",
    "phone": r"(?<![0-9A-Za-z])\+?+[0-9](?:[\x20().-]{0,2}+[0-9]){6,}+(?![0-9A-Za-z])",
}
# Cheap tests that every text with a candidate passes.
_HINTS = {
    "email": r"@|[(\[{]at[)\]}]",
    "ip": r"[0-9] ?[(\[{.]",
    "card": r"[0-9]{4}[\x20._/-]{1,3}[0-9]{2}",
    "phone": r"[0-9][\x20().-]{0,2}[0-9]",
}
# Words before a candidate that speak for its kind, and words that speak against all kinds.
_CUES = {
    "email": "mail|contact|write|reach|address",
    "ip": "ip|host|server|address|login|from",
    "card": "card|visa|mastercard|amex|credit|debit",
    "phone": "tel|telephone|phone|mobile|cell|call|fax|whatsapp",
}
_OTHER_CUE = "order|invoice|isbn|ean|ref|reference|version|release|serial|part|page|section|item|date|total|price"
_CUE_END = r"(?:[^A-Za-z0-9]*(?:no|nr|number|me|us|at|is|to|on)?[^A-Za-z0-9]*)$"
FEATURES = ("digits", "letters", "marks", "masks", "groups", "head", "tail", "luhn", "cue")
MIN_PRECISION = 0.95
_SPANS = "array<struct<start:int,stop:int,value:string,cue:int>>"


def _matches(text: Column, pattern: str, cue: str = "") -> Column:
    """(start, stop, value, cue) of every leftmost non-overlapping match, in characters.

    ``cue`` is 2 after one of the given words, 0 after one that speaks against
    personal data, and 1 otherwise.
    """

    def weigh(before: Column) -> Column:
        if not cue:
            return F.lit(1)
        hit, miss = (before.rlike(rf"(?i)(?<![A-Za-z])(?:{words}){_CUE_END}") for words in (cue, _OTHER_CUE))
        return F.when(hit, 2).when(miss, 0).otherwise(1)

    steps = F.zip_with(
        F.split(text, pattern),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda gap, value: F.struct(
            F.length(gap).alias("gap"), value.alias("value"), weigh(F.right(gap, F.lit(24))).alias("cue")
        ),
    )

    def walk(done: Column, step: Column) -> Column:
        start = done["at"] + step["gap"]
        stop = start + F.coalesce(F.length(step["value"]), F.lit(0))
        span = F.struct(start.alias("start"), stop.alias("stop"), step["value"].alias("value"), step["cue"].alias("cue"))
        return F.struct(stop.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))
    return F.filter(F.aggregate(steps, nothing, walk, lambda done: done["spans"]), lambda span: span["value"].isNotNull())


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def step(done: Column, place: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - place, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return done + F.when(place % 2 == 1, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), step) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    size = F.length(_digits(value))
    if kind == "ip":
        return value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
    if kind == "card":
        return size.between(14, 19) & _passes_luhn(_digits(value))
    return size.between(10, 15) if kind == "phone" else F.lit(True)


def _only_if(condition: Column, spans: Column) -> Column:
    return F.when(condition, spans).otherwise(F.array().cast(_SPANS))


def _strict(text: Column, kind: str) -> Column:
    return F.filter(_matches(text, PATTERNS[kind]), lambda span: _valid(kind, span["value"]))


def find_candidates(docs: DataFrame) -> DataFrame:
    """The doc_id, and for each kind its strict matches and, as ``loose_<kind>``, its candidates."""
    text = F.coalesce("text", F.lit(""))
    has = {
        "email": text.contains("@"),
        "ip": text.rlike(r"[0-9]\.[0-9]"),
        "card": text.rlike(r"[0-9][\x20-]?[0-9]"),
        "phone": text.contains("+"),
    }
    strict = [_only_if(has[kind], _strict(text, kind)).alias(kind) for kind in KINDS]
    loose = [
        _only_if(text.rlike(_HINTS[kind]), _matches(text, CANDIDATES[kind], _CUES[kind])).alias(f"loose_{kind}") for kind in KINDS
    ]
    return docs.select("doc_id", *strict, *loose)


def _features(span: Column) -> Column:
    """A struct of small whole numbers that describe the format and context of a candidate."""
    value = span["value"]

    def count(pattern: str, most: int) -> Column:
        return F.least(F.regexp_count(value, F.lit(pattern)), F.lit(most))

    def size(pattern: str) -> Column:
        return F.least(F.length(F.regexp_extract(value, pattern, 0)), F.lit(8))

    columns = {
        "digits": count("[0-9]", 20),
        "letters": count("[A-Za-z]", 12),
        "marks": count(r"[\x20()+@/_-]", 6),
        "masks": count(r"[(\[{](?:at|dot|\.)[)\]}]", 4),
        "groups": count("[0-9A-Za-z]+", 8),
        "head": size("[0-9A-Za-z]+"),
        "tail": size("[0-9A-Za-z]+$"),
        "luhn": _passes_luhn(_digits(F.concat(F.lit("0"), value))).cast("int"),
        "cue": span["cue"],
    }
    return F.struct(*(columns[name].alias(name) for name in FEATURES))


def boost_trees(cells: np.ndarray, rows: np.ndarray, hits: np.ndarray, rounds: int = 20, rate: float = 0.5) -> list[tuple]:
    """Gradient-boosted trees of two levels over cells of equal features.

    ``rows`` and ``hits`` count the candidates and the positives of each cell.
    A tree is (feature, limit, low, high), where low and high are again
    (feature, limit, value, value).
    """
    scores = np.zeros(len(cells))

    def split(inside: np.ndarray) -> tuple[int, int]:
        chance = 1 / (1 + np.exp(-scores))
        slope, curve = (hits - rows * chance) * inside, rows * chance * (1 - chance) * inside
        best, at = -1.0, (0, 0)
        for feature in range(cells.shape[1]):
            for limit in np.unique(cells[:, feature]):
                low = cells[:, feature] <= limit
                gain = sum(slope[side].sum() ** 2 / (curve[side].sum() + 1) for side in (low, ~low))
                if gain > best + 1e-9:
                    best, at = gain, (feature, int(limit))
        return at

    def leaf(inside: np.ndarray) -> float:
        chance = 1 / (1 + np.exp(-scores[inside]))
        return float(rate * (hits[inside] - rows[inside] * chance).sum() / ((rows[inside] * chance * (1 - chance)).sum() + 1))

    trees = []
    for _ in range(rounds):
        feature, limit = split(np.ones(len(cells)))
        sides, change = [], np.zeros(len(cells))
        for side in (cells[:, feature] <= limit, cells[:, feature] > limit):
            inner, cut = split(side)
            low, high = side & (cells[:, inner] <= cut), side & (cells[:, inner] > cut)
            values = leaf(low), leaf(high)
            change[low], change[high] = values
            sides.append((inner, cut, *values))
        scores += change
        trees.append((feature, limit, *sides))
    return trees


def tree_scores(trees: list[tuple], features: list) -> Column | np.ndarray:
    """Sum of the trees' values, for columns or for arrays of features."""
    choose = np.where if isinstance(features[0], np.ndarray) else lambda test, a, b: F.when(test, a).otherwise(b)

    def inner(side: tuple) -> Column | np.ndarray:
        return choose(features[side[0]] <= side[1], side[2], side[3])

    return reduce(add, (choose(features[f] <= limit, inner(low), inner(high)) for f, limit, low, high in trees))


def learn_from_examples(spark: SparkSession, kind: str) -> tuple[list[tuple], float]:
    """Trees for one generator, and the score down to which held-out examples are precise enough."""
    examples = spark.createDataFrame(labelled_examples(kind), "held_out int, hit int, text string")
    spans = _matches(F.col("text"), CANDIDATES[kind], _CUES[kind])
    cells = (
        examples.select("held_out", "hit", F.explode(spans).alias("span"))
        .select("held_out", "hit", _features(F.col("span")).alias("features"))
        .select("held_out", "hit", "features.*")
        .groupBy("held_out", *FEATURES)
        .agg(F.count("*").alias("rows"), F.sum("hit").alias("hits"))
        .orderBy("held_out", *FEATURES)
        .toPandas()
    )
    train, test = (cells[cells.held_out == part] for part in (0, 1))
    trees = boost_trees(train[list(FEATURES)].to_numpy(), train["rows"].to_numpy(), train["hits"].to_numpy())
    scores = tree_scores(trees, [test[name].to_numpy() for name in FEATURES])
    # Go down the scores to the first at which the examples are no longer precise enough; the threshold is halfway to it.
    levels, level = np.unique(-scores, return_inverse=True)
    rows, hits = (np.bincount(level, test[name].to_numpy()) for name in ("rows", "hits"))
    stop = int(np.argmax(hits < MIN_PRECISION * rows))
    return trees, float(-levels[max(stop - 1, 0) : stop + 1].mean())


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in each document.

    Returns (doc_id, base, added): arrays of (start, kind_no, stop) in order,
    counted in characters, end exclusive; ``kind_no`` is the place in KINDS.
    ``base`` holds the strict finds.  ``added`` holds candidates outside them
    whose tree score reaches the threshold of their kind; those of different
    kinds may overlap.

    Null and empty texts have no spans, very long ones are searched whole, and
    repeated rows each return their own.  Other columns are ignored.
    """
    found = cut_lineage(find_candidates(docs))

    def placed(spans: Column, kind: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), kind.alias("kind_no"), s["stop"].alias("stop")))

    base = F.array_sort(F.concat(*(placed(F.col(kind), F.lit(i)) for i, kind in enumerate(KINDS))))
    spark = docs.sparkSession
    added = [placed(_chosen(kind, *learn_from_examples(spark, kind)), F.lit(i)) for i, kind in enumerate(KINDS)]
    return found.select("doc_id", base.alias("base"), F.array_sort(F.concat(*added)).alias("added"))


def _chosen(kind: str, trees: list[tuple], threshold: float) -> Column:
    """Candidates of one kind that overlap no strict find and score high enough."""

    def free(span: Column) -> Column:
        def meets(other: Column) -> Column:
            return (other["start"] < span["stop"]) & (span["start"] < other["stop"])

        return ~reduce(Column.__or__, (F.exists(name, meets) for name in KINDS))

    def described(span: Column) -> Column:
        return F.struct(span["start"].alias("start"), span["stop"].alias("stop"), _features(span).alias("features"))

    return F.filter(
        F.transform(F.filter(f"loose_{kind}", free), described),
        lambda span: tree_scores(trees, [span["features"][name] for name in FEATURES]) >= threshold,
    )
