"""Secrets in texts: known formats by pattern, unknown ones by tests of randomness.

Keys and passwords are drawn at random; names, words and paths are not. Every long
string of key characters therefore goes through a battery of tests, each against the
alphabet of the encoding that the string seems to use (:data:`ENCODINGS`):

* uniformity: the chi-squared statistic of its symbols. Ordinary strings repeat
  some symbols often, which raises the statistic in proportion to their length;
* runs: how often neighbours change between small letters, capitals, digits and
  signs. Ordinary strings keep to one class for long;
* serial correlation of neighbouring symbols, which rejects alphabets, counters and
  other sequences that are uniform but ordered.

The first two give one p-value for "this is an ordinary string". Its mean and spread
follow from the length, so a short string needs a clearer result. Strings of similar
length are then judged together: the Benjamini-Hochberg rule picks the p-value up to
which at most ``false_share`` of the reported ones are expected to be ordinary.

Texts are read once. What is kept of them are positions and p-values; a histogram
of p-values, one small row per length class and step, gives the limits.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import documents, free_name, store

# Secrets with a known format, in the order in which they are listed.
ASSIGNED = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED = 6
ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
LONG_HEX = "[0-9a-f]{24,}"
KINDS = ["assign", "access", "hex", "random"]

CANDIDATE = "[A-Za-z0-9+/_-]{20,}"

# Per encoding: its shape, its alphabet, and the chance that two symbols of an ordinary
# string are equal (of digits 1 in 10, of letters in prose about 1 in 15).
ENCODINGS = [
    ("^([0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef", 0.1),
    ("^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 0.065),
    ("", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", 0.065),
]
# How often neighbours in ordinary strings are of different classes.
ORDINARY_CHANGES = 0.2
# Two-sided limit of the serial correlation in standard deviations: 1 in 1000.
MAX_CORRELATION = 3.29
# p-values are counted in steps of a tenth of a power of ten, down to 1e-30.
_STEPS = 300
_BLOCK = 64


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda total, n: total + n)


def running_sums(numbers: Column) -> Column:
    """For each element of a long array, the sum up to and including it.

    Sums are taken in blocks, so that an array of a million elements stays cheap.
    """

    def over_blocks(blocks: Column) -> Column:
        return _let(F.transform(blocks, _total), lambda totals: F.flatten(F.transform(blocks, in_block(totals))))

    def in_block(totals: Column):
        return lambda block, b: _let(
            _total(F.slice(totals, 1, b)),
            lambda before: F.transform(block, lambda _, i: before + _total(F.slice(block, 1, i + 1))),
        )

    last = F.floor((F.size(numbers) - 1) / _BLOCK).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), last), lambda b: F.slice(numbers, b * _BLOCK + 1, _BLOCK))
    return F.when(F.size(numbers) == 0, F.array().cast("array<bigint>")).otherwise(_let(blocks, over_blocks))


def matches(text: Column, pattern: str) -> Column:
    """All matches from left to right, as structs of start, end (exclusive) and value.

    Positions count code points. A match begins where the text between the matches
    and the earlier matches end, so lengths alone give them.
    """

    def place(found: Column) -> Column:
        between = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
        lengths = F.zip_with(between, found, lambda gap, value: (F.length(gap) + F.length(value)).cast("long"))
        return F.zip_with(
            found,
            running_sums(lengths),
            lambda value, end: F.struct((end - F.length(value)).alias("start"), end.alias("end"), value.alias("value")),
        )

    none = F.array().cast("array<struct<start:bigint,end:bigint,value:string>>")
    return _let(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda found: F.when(F.size(found) == 0, none).otherwise(place(found)),
    )


def _spans(found: Column, kind: str) -> Column:
    return F.transform(
        found,
        lambda m: F.struct(
            m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m["end"].alias("end")
        ),
    )


def known_formats(text: Column) -> Column:
    """Spans (start, kind, end) of the three known formats, in order."""
    assigned = F.filter(
        matches(text, ASSIGNED), lambda m: F.length(F.regexp_extract(m["value"], ASSIGNED, 2)) >= MIN_ASSIGNED
    )
    return F.array_sort(
        F.concat(
            _spans(assigned, "assign"),
            _spans(matches(text, ACCESS_KEY), "access"),
            _spans(matches(text, LONG_HEX), "hex"),
        )
    )


def _ordinary(value: Column, alphabet: str, equal: float) -> Column:
    """An upper bound of the chance that an ordinary string looks this random."""
    size = len(alphabet)

    def judge(v: Column) -> Column:
        n = F.length(v).cast("double")
        symbols = F.split(v, "")
        counts = F.transform(F.array_distinct(symbols), lambda s: n - F.length(F.replace(v, s, F.lit(""))))
        squares = F.aggregate(counts, F.lit(0.0), lambda total, c: total + c * c)
        # Chi-squared of unequal symbols: its excess over the uniform case grows with n.
        excess = (n - 1) * (size * equal - 1)
        uniform = (size - 1 + excess - (size * squares / n - n)) / F.sqrt(2 * (size - 1 + 2 * excess))

        classes = F.split(F.translate(v, *_CLASSES), "")
        changes = _pairs(classes, lambda a, b: (a != b).cast("double"))
        spread = F.sqrt((n - 1) * ORDINARY_CHANGES * (1 - ORDINARY_CHANGES))
        mixed = (changes - (n - 1) * ORDINARY_CHANGES) / spread

        z = (uniform + mixed) / F.sqrt(F.lit(2.0))
        places = F.transform(symbols, lambda s: F.instr(F.lit(alphabet), s).cast("double"))
        chance = F.when(z > 0, 0.5 * F.exp(-z * z / 2)).otherwise(1.0)
        return F.when(_correlation(places, n) > MAX_CORRELATION, 1.0).otherwise(chance)

    return _let(value, judge)


# Each symbol's class: small letter, capital, digit, or a sign as it is.
_SMALL = "abcdefghijklmnopqrstuvwxyz"
_CLASSES = (_SMALL + _SMALL.upper() + "0123456789", "a" * 26 + "A" * 26 + "0" * 10)


def _pairs(values: Column, of_pair: Callable[[Column, Column], Column]) -> Column:
    """The sum of ``of_pair`` over neighbouring elements."""
    n = F.size(values)
    each = F.zip_with(F.slice(values, F.lit(1), n - 1), F.slice(values, F.lit(2), n - 1), of_pair)
    return F.aggregate(each, F.lit(0.0), lambda total, x: total + x)


def _correlation(places: Column, n: Column) -> Column:
    """The correlation of neighbouring symbols in standard deviations; infinite for one repeated symbol."""

    def centred(c: Column) -> Column:
        spread = F.aggregate(c, F.lit(0.0), lambda total, x: total + x * x)
        return F.when(spread == 0, float("inf")).otherwise(F.abs(_pairs(c, lambda a, b: a * b)) / spread * F.sqrt(n))

    mean = F.aggregate(places, F.lit(0.0), lambda total, x: total + x) / n
    return _let(mean, lambda m: _let(F.transform(places, lambda x: x - m), centred))


def tested_strings(text: Column) -> Column:
    """Every long string of key characters: start, end, its length class and its p-value's step."""

    def judge(m: Column) -> Column:
        value = m["value"]
        chance = F.lit(1.0)
        for shape, alphabet, equal in reversed(ENCODINGS):
            plain = F.lower(value) if alphabet[0] == "0" else F.translate(value, "-_", "+/")
            if shape:
                chance = F.when(value.rlike(shape), _ordinary(plain, alphabet, equal)).otherwise(chance)
            else:
                chance = _ordinary(plain, alphabet, equal)
        step = F.floor(-10 * F.log10(F.greatest(chance, F.lit(10.0 ** (-_STEPS / 10)))))
        return F.struct(
            m["start"].alias("start"),
            m["end"].alias("end"),
            F.floor(F.log2(F.length(value).cast("double"))).cast("int").alias("size"),
            step.cast("int").alias("step"),
        )

    return F.transform(matches(text, CANDIDATE), judge)


def step_limits(tested: DataFrame, false_share: float) -> dict[int, int]:
    """Per length class the smallest step at which strings are reported.

    ``tested`` holds a ``size`` and ``step`` per string. The result has one entry per
    power of two of the length, at most 31.
    """
    counts = tested.groupBy("size", "step").agg(F.count(F.lit(1)).alias("n"))
    clearest_first = Window.partitionBy("size").orderBy(F.desc("step"))
    ranked = counts.select(
        "size", "step", F.sum("n").over(clearest_first).alias("found"), F.sum("n").over(Window.partitionBy("size")).alias("all")
    )
    expected_false = F.col("all") * F.pow(F.lit(10.0), -F.col("step") / 10)
    kept = ranked.where(expected_false <= false_share * F.col("found")).groupBy("size").agg(F.min("step").alias("step"))
    return {r["size"]: r["step"] for r in kept.collect()}


def find_secrets(docs: DataFrame, false_share: float = 0.01) -> DataFrame:
    """``docs`` without its text, with ``secrets``: an array of start, kind (a place in :data:`KINDS`) and end.

    Reads ``text``; all other columns and every row are kept, and none is looked at, so
    null and repeated ids need no care. Null and empty texts have no secrets. Spans are
    ordered by start, then kind; ends are exclusive and count code points. A random
    string that is already reported as an access key or a hexadecimal one is not repeated.
    """
    text = F.coalesce("text", F.lit(""))
    found, strings = free_name(docs, "secrets"), free_name(docs, "tested")
    scanned = store(
        docs.select(
            *[F.col(c) for c in docs.columns if c != "text"],
            known_formats(text).alias(found),
            tested_strings(text).alias(strings),
        ),
        "secrets",
    )
    limits = step_limits(scanned.select(F.inline(strings)), false_share)

    def clear(m: Column) -> Column:
        passes = [(m["size"] == size) & (m["step"] >= step) for size, step in sorted(limits.items())]
        return F.coalesce(*[F.when(p, True) for p in passes], F.lit(False))

    def place(s: Column) -> Column:
        return F.struct(s["start"].alias("start"), s["end"].alias("end"))

    exact = F.filter(found, lambda s: s["kind"] != KINDS.index("assign"))
    random = F.array_except(F.transform(F.filter(strings, clear), place), F.transform(exact, place))
    return scanned.withColumn(found, F.array_sort(F.concat(found, _spans(random, "random")))).drop(strings)


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def _number(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: their number by known format, a digest of those, and all spans."""
    found = find_secrets(documents(spark, tables_dir).select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"] != KINDS.index("random"))
    counts = [_number("secrets", kind).alias(f"n_{kind}") for kind in KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
