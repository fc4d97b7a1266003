"""Personal data in texts: known formats, and further identifiers found by their context.

E-mail addresses, IP addresses, payment cards and phone numbers of known
format are the seeds.  The words before them are lexical patterns ("call me
at"); patterns and the strings that follow them form a bipartite graph on
which confidence spreads in rounds: a pattern is as good as the strings it
introduces, a string as good as its patterns.  What a confident pattern
introduces is personal data too, whatever its format, and helps to find more
patterns.

Only built-in Spark functions run on the texts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from anchorline.session import stash

# Each format in linear time: a run of characters is entered at its start, or
# where the previous match ended, and never given back.
_MAIL = "A-Za-z0-9._%+-"
FORMATS = {
    "email": rf"(?:\G|(?<![{_MAIL}]))[{_MAIL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_OCTETS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$"
# Strings with a digit that may identify someone: six characters or more.
IDENTIFIER = r"(?<![A-Za-z0-9._@/+-])(?=[A-Za-z._@/-]*+[0-9])[A-Za-z0-9][A-Za-z0-9._@/-]{4,}(?<=[A-Za-z0-9])"
PLACES = "array<struct<start:int,end:int>>"
# Characters before a span that are read as its context, and how many shorter matches may stand in them.
CONTEXT, CONTEXT_MATCHES = 60, 12
# Matches whose places are added up one by one; the sums of whole blocks come first.
BLOCK = 256


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """True when a string of digits passes the Luhn check."""

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - place, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when(place % 2 == 1, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _valid(kind: str) -> Callable[[Column], Column]:
    """The test that a match of the format must pass."""

    def test(span: Column) -> Column:
        size = F.length(_digits(span["value"]))
        if kind == "ip":
            return span["value"].rlike(_OCTETS)
        if kind == "card":
            return F.when(size.between(13, 19), luhn(_digits(span["value"]))).otherwise(False)
        return size.between(9, 15) if kind == "phone" else F.lit(True)

    return test


def _last(value: Column) -> Column:
    return F.right(value, F.lit(CONTEXT))


def _places(steps: Column) -> Column:
    """Start and end of each match, from the ``gap`` before it and its own ``size``."""
    count = F.ceil(F.size(steps) / BLOCK).cast("int")

    def block(b: Column) -> Column:
        return F.slice(steps, b * BLOCK + 1, F.lit(BLOCK))

    def total(b: Column) -> Column:
        return F.aggregate(block(b), F.lit(0), lambda sum_, s: sum_ + s["gap"] + s["size"])

    sums = F.transform(F.sequence(F.lit(0), count - 1), total)
    offsets = F.aggregate(sums, F.array(F.lit(0)), lambda done, x: F.array_append(done, F.element_at(done, -1) + x))

    def place(offset: Column, b: Column) -> Column:
        def add(done: Column, s: Column) -> Column:
            start = F.coalesce(F.get(done, F.size(done) - 1)["end"], offset) + s["gap"]
            return F.array_append(done, F.struct(start.alias("start"), (start + s["size"]).alias("end")))

        return F.aggregate(block(b), F.array().cast(PLACES), add)

    return F.flatten(F.transform(offsets, place))


def add_spans(texts: DataFrame, name: str, pattern: str) -> DataFrame:
    """Adds ``name``: the leftmost non-overlapping matches in ``text``, in code points, end exclusive.

    Each has ``start, end, value`` and ``before``, the characters in front of it.
    The time grows with the text and the matches, not with their product.
    """
    found, steps, fronts = (f"_{name}_{part}" for part in ("found", "steps", "fronts"))
    pieces = F.split("text", pattern, -1)
    some = F.size(found) > 0
    sizes = F.zip_with(pieces, F.col(found), lambda p, v: F.struct(F.length(p).alias("gap"), F.length(v).alias("size")))
    # The text between two matches, and the match before it.
    between = F.zip_with(pieces, F.concat(F.array(F.lit("")), found), lambda p, v: _last(F.concat(v, p)))

    def before(i: Column) -> Column:
        n = F.least(i + 1, F.lit(CONTEXT_MATCHES))
        return _last(F.array_join(F.slice(fronts, i + 2 - n, n), ""))

    located = (
        texts.withColumn(found, F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
        .withColumns({steps: F.when(some, F.slice(sizes, F.lit(1), F.size(found))), fronts: F.when(some, between)})
    )
    values = F.zip_with(_places(F.col(steps)), F.col(found), lambda p, v: F.struct(p["start"], p["end"], v.alias("value")))
    fronted = F.zip_with(
        values,
        F.transform(F.slice(fronts, F.lit(1), F.size(found)), lambda _, i: before(i)),
        lambda s, x: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"), x.alias("before")),
    )
    nothing = F.array().cast("array<struct<start:int,end:int,value:string,before:string>>")
    return located.withColumn(name, F.when(some, fronted).otherwise(nothing)).drop(found, steps, fronts)


def _context(before: Column) -> Column:
    """Up to three words at the end of ``before``, in its last line, in lower case."""
    return F.lower(F.trim(F.regexp_extract(before, r"((?:[^ \t\n\r]+[ \t]+){0,2}[^ \t\n\r]+)[ \t\"'(]*$", 1)))


def _suffixes(context: Column) -> Column:
    """The last word of a context, its last two words, and so on up to the whole."""
    words = F.split(context, "[ \t]+")
    return F.transform(F.sequence(F.lit(1), F.size(words)), lambda n: F.array_join(F.slice(words, -n, n), " "))


@dataclass(frozen=True)
class Trust:
    """When a pattern is believed: distinct trusted strings after it, and its confidence; and the rounds of scoring."""

    seeds: int = 3
    confidence: float = 0.6
    rounds: int = 3


def score_patterns(mentions: DataFrame, trust: Trust) -> DataFrame:
    """``(context, kind)`` of the contexts that end in a pattern to believe.

    ``mentions`` has ``context``, ``value`` and ``kind`` (NULL for strings of
    no known format).  A context of three words holds three patterns, so that
    a short cue is recognised after any words; its most confident pattern
    decides.  Strings learnt in a round support further patterns in the next.
    """
    edges = stash(mentions.where("context <> ''").groupBy("context", "value").agg(F.max("kind").alias("seed")), "edges")
    links = stash(
        edges.select(F.explode(_suffixes(F.col("context"))).alias("pattern"), "value", "seed")
        .groupBy("pattern", "value")
        .agg(F.max("seed").alias("seed")),
        "links",
    )
    endings = edges.select("context").distinct().select("context", F.explode(_suffixes(F.col("context"))).alias("pattern"))
    seeds = links.where("seed is not null").select("value", F.col("seed").alias("kind"), F.lit(1.0).alias("score")).distinct()
    sizes = links.groupBy("pattern").agg(F.count(F.lit(1)).alias("size"))
    strings, told = seeds, None
    for _ in range(trust.rounds):
        support = (
            links.join(strings, "value")
            .groupBy("pattern", "kind")
            .agg(F.sum("score").alias("sum"), F.count_if(F.col("score") >= trust.confidence).alias("trusted"))
            .where(F.col("trusted") >= trust.seeds)
        )
        patterns = stash(
            support.join(sizes, "pattern")
            .withColumn("confidence", F.col("sum") / F.col("size"))
            .where(F.col("confidence") >= trust.confidence),
            "patterns",
        )
        best = F.max(F.struct("confidence", "kind", "pattern")).alias("best")
        told = endings.join(patterns, "pattern").groupBy("context").agg(best).select("context", "best.*")
        doubt = F.exp(F.sum(F.log(F.greatest(1 - F.col("confidence"), F.lit(1e-9)))))
        learnt = (
            edges.where("seed is null")
            .join(told, "context")
            .select("value", "kind", "pattern", "confidence")
            .distinct()
            .groupBy("value", "kind")
            .agg((1 - doubt).alias("score"))
        )
        strings = seeds.unionByName(learnt)
    return told.select("context", "kind")


def find_personal_data(documents: DataFrame, trust: Trust = Trust()) -> DataFrame:
    """``doc_id``, the spans of each format in ``FORMATS``, and ``found``: spans known by their context.

    One row per input row; NULL and empty texts have no spans.  A found span
    carries the kind of data its pattern introduces and never overlaps a span
    of known format.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    for kind, pattern in FORMATS.items():
        texts = add_spans(texts, kind, pattern)
        texts = texts.withColumn(kind, F.filter(kind, _valid(kind)))
    texts = add_spans(texts, "other", IDENTIFIER)

    def mention(kind: str | None):
        return lambda s: F.struct(
            F.lit(kind).cast("string").alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
            s["value"].alias("value"), _context(s["before"]).alias("context"),
        )

    mentions = F.concat(*[F.transform(kind, mention(kind)) for kind in FORMATS], F.transform("other", mention(None)))
    rows = stash(
        texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", *FORMATS, mentions.alias("mentions")), "spans"
    )
    # In order of their starts, a span can only touch the known ones that end last before it or start next.
    ahead = Window.partitionBy("row").orderBy("start", "end", "kind").rowsBetween(Window.unboundedPreceding, -1)
    behind = Window.partitionBy("row").orderBy(F.desc("start"), F.desc("end"), F.desc("kind")).rowsBetween(Window.unboundedPreceding, -1)
    known = F.col("kind").isNotNull()
    touched = (F.max(F.when(known, F.col("end"))).over(ahead) > F.col("start")) | (
        F.min(F.when(known, F.col("start"))).over(behind) < F.col("end")
    )
    placed = rows.select("row", F.inline("mentions")).withColumn("touched", F.coalesce(touched, F.lit(False)))
    flat = stash(placed.where(known | ~F.col("touched")).drop("touched"), "mentions")
    patterns = score_patterns(flat, trust).withColumnRenamed("kind", "told")
    found = (
        flat.where("kind is null")
        .join(patterns, "context")
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end", "told"))).alias("found"))
    )
    nothing = F.array().cast("array<struct<start:int,end:int,told:string>>")
    return rows.drop("mentions").join(found, "row", "left").withColumn("found", F.coalesce("found", nothing)).drop("row")


def span_list(spans: dict[str, Column]) -> Column:
    """``kind:start:end`` of all spans, by kind and then start, joined by commas."""

    def named(kind: str) -> Callable[[Column], Column]:
        return lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"])

    texts = [F.transform(F.array_sort(column), named(kind)) for kind, column in spans.items()]
    return F.array_join(reduce(F.concat, texts), ",")
