"""Find secrets in texts: known patterns, and strings that pass a battery of randomness tests.

Everything here is a column expression, so scans run without Python workers.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Known kinds in their order: a pattern, the group that holds the secret, and the least length of that group.
KNOWN = {
    "assign": (r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}+", 0, 24),
}
# Strings of which a text must hold one to match, which are faster to look for.
HINTS = {"assign": (":", "="), "access": ("AKIA",)}
RANDOM = "random"

# Runs of characters that encoded keys are made of.
ENCODED = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
# A key can be part of a run, as behind a URL's path or a prefix: what is left between '+' and '/', or between '-' and '_'.
PARTS = (r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+", r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{20,}+")

# Encodings from the narrowest to the widest: what their strings look like, and their alphabets in order.
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ENCODINGS = {
    "hex": (r"^[0-9a-f]+$", DIGITS + "abcdef"),
    "HEX": (r"^[0-9A-F]+$", DIGITS + "ABCDEF"),
    "base32": (r"^[A-Z2-7]+$", UPPER + "234567"),
    "base36": (r"^[0-9a-z]+$", DIGITS + LOWER),
    "base64": (r"^[0-9A-Za-z+/]+$", UPPER + LOWER + DIGITS + "+/"),
    "base64url": (r"^[0-9A-Za-z_-]+$", UPPER + LOWER + DIGITS + "-_"),
}
LENGTH_BANDS = (24, 32, 48, 64, 128)
BINS = 1000
# What may be a key: letters with digits, or mixed case with capitals side by side more than once, as a short key can lack digits.
# Each part takes one pass over the string, however long it is.
KEYLIKE = r"^(?:(?=.*[0-9]).*[A-Za-z]|(?>.*?[A-Z]{2})(?>.*?[a-z]).*?[A-Z]{2})"

SPAN = "struct<start: bigint, kind_order: int, kind: string, end: bigint, value: string>"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to ``value``, which is computed once however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def in_blocks(items: Column) -> Column:
    """An array cut into about as many arrays as each holds items, so that folds over them copy little."""

    def cut(all_items: Column) -> Column:
        width = F.greatest(F.ceil(F.sqrt(F.size(all_items))), F.lit(1)).cast("int")
        starts = F.sequence(F.lit(1), F.greatest(F.size(all_items), F.lit(1)), width)
        return F.transform(starts, lambda start: F.slice(all_items, start, width))

    return bound(items, cut)


def running(values: Column, first: Column, step: Callable[[Column, Column], Column]) -> Column:
    """What ``step`` has made of ``first`` before each of the values."""
    return F.aggregate(values, F.array(first), lambda done, value: F.concat(done, F.array(step(F.element_at(done, -1), value))))


def located(text: Column, pattern: str, group: int, least: int, kind: str, order: int) -> Column:
    """All leftmost non-overlapping matches of ``pattern`` with a long enough group, as an array of ``SPAN``.

    Positions are code points.  They follow from the lengths of the matches and
    of the texts between them.
    """
    whole, value = (F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, group))
    # One more gap than matches: the text after the last.
    gaps = F.slice(F.split(text, pattern, -1), 1, F.size(whole))
    steps = F.zip_with(gaps, whole, lambda gap, match: F.struct(F.char_length(gap).alias("gap"), F.char_length(match).alias("length")))
    steps = F.zip_with(steps, value, lambda step, found: step.withField("value", found))
    empty = F.array().cast(f"array<{SPAN}>")

    def add(state: Column, match: Column) -> Column:
        start = state["at"] + match["gap"]
        end = start + match["length"]
        span = F.struct(start.alias("start"), F.lit(order).alias("kind_order"), F.lit(kind).alias("kind"), end.alias("end"), match["value"].alias("value"))
        long_enough = F.char_length(match["value"]) >= least
        return F.struct(end.alias("at"), F.when(long_enough, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    def place(blocks: Column) -> Column:
        passed = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0).cast("long"), lambda n, match: n + match["gap"] + match["length"]))
        starts = F.slice(running(passed, F.lit(0).cast("long"), lambda at, n: at + n), 1, F.size(blocks))

        def scan(block: Column, at: Column) -> Column:
            return F.aggregate(block, F.struct(at.alias("at"), empty.alias("spans")), add, lambda state: state["spans"])

        return F.flatten(F.zip_with(blocks, starts, scan))

    spans = bound(in_blocks(steps), place)
    possible = text.rlike(pattern)
    if kind in HINTS:
        possible = reduce(or_, (F.contains(text, F.lit(hint)) for hint in HINTS[kind])) & possible
    return F.when(possible, spans).otherwise(empty)


def two_sided(z: Column) -> Column:
    """The chance of a normal deviate at least as far from 0 as ``z`` (a logistic approximation)."""
    far = F.least(F.abs(z), F.lit(8.0))
    return 2 / (1 + F.exp(1.5976 * far + 0.07056 * F.pow(far, F.lit(3))))


def randomness(value: Column, alphabet: Column) -> Column:
    """How well a string agrees with independent uniform draws from its alphabet: a p-value.

    The least of three tests' p-values, times three: chi-squared of the letter
    counts, the number of runs in the lower and upper half of the alphabet, and
    the correlation of neighbours.
    """
    size, length = F.char_length(alphabet), F.char_length(value)
    letters = F.split(value, "")
    codes = F.transform(letters, lambda c: (F.position(c, alphabet) - 1).cast("double"))
    squares = F.aggregate(
        F.array_distinct(letters),
        F.lit(0.0),
        lambda total, c: total + F.pow(length - F.char_length(F.replace(value, c, F.lit(""))), F.lit(2)),
    )
    neighbours = F.zip_with(
        F.slice(codes, 1, length - 1), F.slice(codes, 2, length - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b"))
    )
    half, mean, variance = size / 2, (size - 1) / 2, (size * size - 1) / 12

    def count(sums: Column, n: Column) -> Column:
        changed = ((n["a"] < half) != (n["b"] < half)).cast("double")
        product = (n["a"] - mean) * (n["b"] - mean)
        return F.struct((sums["changes"] + changed).alias("changes"), (sums["products"] + product).alias("products"))

    def combine(sums: Column) -> Column:
        chi = (size * squares / length - length - (size - 1)) / F.sqrt(2 * (size - 1) * (1 - 1 / length))
        runs = (sums["changes"] - (length - 1) / 2) / F.sqrt((length - 1) / 4)
        serial = sums["products"] / variance / F.sqrt(length - 1)
        # Counts more even than chance are no sign against a key, so chi-squared has one side.
        return F.least(F.lit(1.0), 1.5 * two_sided(F.greatest(chi, F.lit(0.0))), 3 * two_sided(F.greatest(F.abs(runs), F.abs(serial))))

    return F.aggregate(neighbours, F.struct(F.lit(0.0).alias("changes"), F.lit(0.0).alias("products")), count, combine)


def parts(run: Column) -> Column:
    """The shorter strings between a run's separators that are long enough, as an array of ``SPAN``."""

    def moved(s: Column) -> Column:
        return s.withField("start", run["start"] + s["start"]).withField("end", run["start"] + s["end"])

    found = F.concat(*(located(run["value"], pattern, 0, 20, RANDOM, len(KNOWN)) for pattern in PARTS))
    shorter = F.transform(F.filter(found, lambda s: F.char_length(s["value"]) < F.char_length(run["value"])), moved)
    return F.when(run["value"].rlike("[+/_-]"), shorter).otherwise(F.array().cast(f"array<{SPAN}>"))


def encoded_strings(text: Column) -> Column:
    """Long strings that may be keys in an encoding's alphabet: ``span``, ``part``, ``encoding``, ``band`` and ``p``.

    A run of characters counts as a whole and, with ``part`` set, by the parts
    between its separators.
    """

    def marked(found: Column, part: bool) -> Column:
        return F.transform(found, lambda s: F.struct(s.alias("span"), F.lit(part).alias("part")))

    runs = located(text, ENCODED, 0, 20, RANDOM, len(KNOWN))
    spans = F.filter(
        F.flatten(F.transform(runs, lambda run: F.concat(marked(F.array(run), False), marked(parts(run), True)))),
        lambda s: s["span"]["value"].rlike(KEYLIKE),
    )

    def infer(s: Column) -> Column:
        span = s["span"]
        found = F.lit(None).cast("struct<name: string, alphabet: string>")
        for name, (pattern, alphabet) in reversed(ENCODINGS.items()):
            found = F.when(span["value"].rlike(pattern), F.struct(F.lit(name).alias("name"), F.lit(alphabet).alias("alphabet"))).otherwise(found)
        return F.struct(span.alias("span"), s["part"].alias("part"), found.alias("code"))

    def rate(s: Column) -> Column:
        length = F.char_length(s["span"]["value"])
        band = sum(((length >= b).cast("int") for b in LENGTH_BANDS), F.lit(0))
        p = randomness(s["span"]["value"], s["code"]["alphabet"])
        return F.struct(s["span"].alias("span"), s["part"].alias("part"), s["code"]["name"].alias("encoding"), band.alias("band"), p.alias("p"))

    return F.transform(F.filter(F.transform(spans, infer), lambda s: s["code"].isNotNull()), rate)


def ordinary_limit(bins: dict[int, int], most_ordinary: float, most_lost: float) -> float:
    """The p-value up to which strings are taken for ordinary text, from how many have each p-value bin.

    Ordinary strings have small p-values, so the high ones tell how many of all
    are random.  The limit is the least one that leaves at most the share
    ``most_ordinary`` of ordinary strings among those reported, but never loses
    more than the share ``most_lost`` of the random ones.
    """

    def above(p: float) -> float:
        """The chance that the least of three tests' p-values, times three, is higher."""
        return (1 - p / 3) ** 3

    random = sum(n for edge, n in bins.items() if edge > BINS / 2) / above(0.5)
    reported = sum(bins.values())
    limit = 0.0
    for edge in range(BINS):
        if 1 - above(edge / BINS) > most_lost:
            break
        limit = edge / BINS
        reported -= bins.get(edge, 0)
        if reported - random * above(limit) <= most_ordinary * reported:
            break
    return limit


def ordinary_limits(documents: DataFrame, most_ordinary: float = 0.05, most_lost: float = 0.01) -> dict[tuple[str, int], float]:
    """The ``ordinary_limit`` of each encoding and length band over all strings of the corpus.

    Counts by p-value bin are all that leaves the tasks.
    """
    text = F.coalesce("text", F.lit(""))
    found = documents.select(F.explode(encoded_strings(text)).alias("s"))
    binned: dict[tuple[str, int], dict[int, int]] = {}
    for row in found.groupBy("s.encoding", "s.band", F.ceil(F.col("s.p") * BINS).alias("bin")).count().collect():
        binned.setdefault((row["encoding"], row["band"]), {})[row["bin"]] = row["count"]
    return {group: ordinary_limit(bins, most_ordinary, most_lost) for group, bins in binned.items()}


def find_secrets(documents: DataFrame) -> DataFrame:
    """Add ``known_spans`` and ``secret_spans`` (arrays of ``SPAN`` by start) to every row.

    ``known_spans`` are the matches of ``KNOWN``; ``secret_spans`` adds, as kind
    ``random``, the encoded strings outside them that pass the randomness
    tests, without parts of others that pass.  Null and empty texts have none.  Spans of different kinds may
    overlap.
    """
    limits = ordinary_limits(documents)
    text = F.coalesce("text", F.lit(""))
    known = F.array_sort(F.concat(*(located(text, *rule, kind, i) for i, (kind, rule) in enumerate(KNOWN.items()))))

    def passes(s: Column) -> Column:
        limit = F.lit(0.0)
        for (encoding, band), value in limits.items():
            limit = F.when((s["encoding"] == encoding) & (s["band"] == band), F.lit(value)).otherwise(limit)
        return s["p"] > limit

    def new(s: Column) -> Column:
        return ~F.exists("known_spans", lambda k: (k["start"] <= s["span"]["start"]) & (k["end"] >= s["span"]["end"]))

    kept = documents.drop("known_spans", "secret_spans", "encoded_strings", "split_runs")
    scanned = kept.withColumn("known_spans", known).withColumn("encoded_strings", encoded_strings(text))
    passed = scanned.withColumn("encoded_strings", F.filter("encoded_strings", lambda s: passes(s) & new(s)))
    # Only strings with separators have parts.
    split = passed.withColumn("split_runs", F.filter(F.transform("encoded_strings", lambda s: s["span"]), lambda s: s["value"].rlike("[+/_-]")))

    def within(s: Column) -> Column:
        length = s["end"] - s["start"]
        return F.exists("split_runs", lambda o: (o["start"] <= s["start"]) & (o["end"] >= s["end"]) & (o["end"] - o["start"] > length))

    random = F.transform(F.filter("encoded_strings", lambda s: ~(s["part"] & within(s["span"]))), lambda s: s["span"])
    return split.withColumn("secret_spans", F.array_sort(F.concat("known_spans", random))).drop("encoded_strings", "split_runs")


def mask_secrets(documents: DataFrame, mask: str = "[secret]") -> DataFrame:
    """The documents with every secret in ``text`` replaced by ``mask``; all rows stay, and null texts stay null."""
    names = documents.columns
    row = F.struct(*(F.col(c) for c in names)).alias("row")
    found = find_secrets(documents.select(row, "text"))
    text = F.col("text")

    def mask_block(part: Column, spans: Column, origin: Column, at: Column) -> Column:
        """``part``, the text from ``origin`` on, masked from ``at`` on; its pieces in an array."""

        def cut(state: Column, span: Column) -> Column:
            # A span that begins inside the last one only makes it longer.
            before = F.substring(part, state["at"] - origin + 1, span["start"].cast("int") - state["at"])
            pieces = F.when(span["start"] >= state["at"], F.concat(state["pieces"], F.array(before, F.lit(mask)))).otherwise(state["pieces"])
            return F.struct(F.greatest(state["at"], span["end"].cast("int")).alias("at"), pieces.alias("pieces"))

        return F.aggregate(spans, F.struct(at.alias("at"), F.array().cast("array<string>").alias("pieces")), cut, lambda s: s["pieces"])

    def masked(blocks: Column) -> Column:
        reached = F.transform(blocks, lambda spans: F.array_max(F.transform(spans, lambda s: s["end"].cast("int"))))
        ends = running(reached, F.lit(0), lambda at, end: F.greatest(at, end))

        def one(spans: Column, at: Column) -> Column:
            part = F.substring(text, at + 1, F.element_at(spans, -1)["start"].cast("int") - at)
            return bound(part, lambda p: mask_block(p, spans, at, at))

        kept = F.flatten(F.zip_with(blocks, F.slice(ends, 1, F.size(blocks)), one))
        return F.concat(F.array_join(kept, ""), bound(F.element_at(ends, -1), lambda at: F.substring(text, at + 1, F.char_length(text))))

    clean = F.when(F.size("secret_spans") > 0, bound(in_blocks(F.col("secret_spans")), masked)).otherwise(text)
    return found.select(*(clean.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in names))


def secret_report(documents: DataFrame) -> DataFrame:
    """Per document the number of known secrets by kind, a digest of their places and all places found."""
    found = find_secrets(documents.select("doc_id", "text"))

    def places(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("known_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KNOWN), F.sha2(places("known_spans"), 256).alias("base_sha256"), places("secret_spans").alias("spans"))
