"""Find credentials in texts with patterns and with sliding-window entropy.

Three patterns find passwords and tokens that are assigned, access key ids and
long hexadecimal strings.  Other long strings of key characters are candidates:
their Shannon entropy is followed through a window that moves one character at
a time, updating only the counts of the character that enters and of the one
that leaves.  A string whose window reaches the bound of its character class
is reported unless the allow-list explains it.

Everything is a Spark column expression.  Positions count code points, the end
is exclusive.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.text import unused
from stratum.sources.tables import read_table

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "entropy")
WINDOW = 20
PACKED, BITS = 12, 5  # counts in one number, and bits of each
PORTION = 256


@dataclass(frozen=True)
class CharacterClass:
    """Candidates made of these characters need so many bits per character in a window."""

    pattern: str
    bits: float


CLASSES = (
    CharacterClass(r"^[0-9A-Fa-f]+$", 3.0),
    CharacterClass(r"^[A-Za-z0-9]+$", 3.6),
    CharacterClass(r"^[A-Za-z0-9+/_=-]+$", 3.8),
)

# Strings that look random but are no secrets: numbers, identifiers of the
# form 8-4-4-4-12, and examples that say so (longer strings hold such a word
# by chance).
ALLOWED = (
    r"^[0-9_=+/-]+$",
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    r"^(?=.{1,100}$).*(?i:example|sample|placeholder|changeme|xxxx)",
)


def gathered(items: Column, start: Column, step: Callable, kind: str) -> Column:
    """An array of what ``step(at, item)`` makes of each item, a struct with an ``end``.

    ``at`` is the end of the item before.  Results are put aside in portions,
    as adding to an array copies it.
    """
    none = F.array().cast(f"array<{kind}>")

    def add(state: Column, item: Column) -> Column:
        made = step(state["at"], item)
        full = F.size(state["new"]) >= PORTION
        return F.struct(
            made["end"].alias("at"),
            F.when(full, F.array(made)).otherwise(F.concat(state["new"], F.array(made))).alias("new"),
            F.when(full, F.concat(state["old"], F.array(state["new"]))).otherwise(state["old"]).alias("old"),
        )

    first = F.struct(start.alias("at"), none.alias("new"), F.array().cast(f"array<array<{kind}>>").alias("old"))
    return F.aggregate(items, first, add, lambda state: F.flatten(F.concat(state["old"], F.array(state["new"]))))


def spans(text: Column, pattern: str, kind: int, keep=None, value: int = 0) -> Column:
    """Leftmost non-overlapping matches as (start, kind, end, value) structs.

    The texts between the matches give their positions.
    """
    found = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(value)).alias("value"),
    )

    def place(at: Column, one: Column) -> Column:
        start = at + F.length(one["gap"])
        end = start + F.length(one["match"])
        return F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), one["value"].alias("value"))

    # The last gap has no match after it.
    full = F.filter(found, lambda one: one["match"].isNotNull())
    placed = gathered(full, F.lit(0).cast("long"), place, "struct<start:long,kind:int,end:long,value:string>")
    return F.filter(placed, keep) if keep else placed


def window_entropy(string: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any window.

    With counts ``c`` of ``w`` characters it is log2(w) - sum(c log2 c) / w.  The
    counts are kept from window to window, and only those of the character that
    enters and of the one that leaves change, so the time grows with the
    string's length alone.  They are packed into whole numbers, twelve to each.
    Characters must lie between ``+`` and ``z``.
    """
    weights = F.array(*(F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 1)))
    shift = lambda char: (char % PACKED * BITS).cast("int")
    count = lambda counts, char: F.call_function(
        "shiftright", F.get(counts, F.floor(char / PACKED).cast("int")), shift(char)
    ).bitwiseAND(2**BITS - 1).cast("int")
    weight = lambda c: F.get(weights, c)

    def changed(counts: Column, char: Column, by: int) -> Column:
        one = F.call_function("shiftleft", F.lit(1).cast("long"), shift(char)) * by
        return F.transform(counts, lambda packed, place: F.when(place == F.floor(char / PACKED), packed + one).otherwise(packed))

    def enter(state: Column, char: Column) -> Column:
        before = count(state["counts"], char)
        return F.struct(changed(state["counts"], char, 1).alias("counts"), (state["sum"] + weight(before + 1) - weight(before)).alias("sum"))

    def leave(state: Column, char: Column) -> Column:
        before = count(state["counts"], char)
        less = F.struct(changed(state["counts"], char, -1).alias("counts"), (state["sum"] + weight(before - 1) - weight(before)).alias("sum"))
        return F.when(char.isNull(), state).otherwise(less)

    def move(state: Column, pair: Column) -> Column:
        held = lambda make, old, char: F.get(F.transform(F.array(old), lambda one: make(one, char)), F.lit(0))
        now = held(enter, held(leave, state["now"], pair["leaves"]), pair["enters"])
        return F.get(F.transform(F.array(now), lambda one: F.struct(
            one.alias("now"), F.when(pair["full"], F.least(state["least"], one["sum"])).otherwise(state["least"]).alias("least")
        )), F.lit(0))

    def highest(codes: Column) -> Column:
        gone = F.concat(F.array_repeat(F.lit(None).cast("int"), window), codes)
        pairs = F.transform(codes, lambda code, at: F.struct(code.alias("enters"), at.alias("at")))
        pairs = F.zip_with(pairs, F.slice(gone, 1, F.size(codes)), lambda new, old: F.struct(
            new["enters"].alias("enters"), old.alias("leaves"), (new["at"] >= window - 1).alias("full")
        ))
        groups = -(-(ord("z") - ord("+") + 1) // PACKED)
        empty = F.struct(F.array_repeat(F.lit(0).cast("long"), groups).alias("counts"), F.lit(0.0).alias("sum"))
        start = F.struct(empty.alias("now"), F.lit(math.inf).alias("least"))
        return F.aggregate(pairs, start, move, lambda state: F.lit(math.log2(window)) - state["least"] / window)

    codes = F.transform(F.split(string, ""), lambda char: F.ascii(char) - ord("+"))
    return F.when(F.length(string) >= window, F.get(F.transform(F.array(codes), highest), F.lit(0))).otherwise(F.lit(0.0))


def reads_as_words(string: Column) -> Column:
    """True for strings of letters and marks that look like names, not like keys.

    Names are of one case, or change case at the start of words only and have
    as many vowels as words do; random letters change case at every other
    place, and one in five is a vowel.
    """
    share = lambda pattern: F.regexp_count(string, F.lit(pattern)) / F.length(string)
    changes = share("[a-z](?=[A-Z])|[A-Z](?=[a-z])")
    return ~string.rlike("[0-9]") & ((changes < 0.3) | (share("[AEIOUaeiou]") >= 0.3))


def suspicious(string: Column) -> Column:
    """True for strings random enough for their character class and not allowed."""
    allowed = functools.reduce(lambda a, b: a | b, (string.rlike(p) for p in ALLOWED), reads_as_words(string))
    bits = F.lit(99.0)
    for one in reversed(CLASSES):
        bits = F.when(string.rlike(one.pattern), F.lit(one.bits)).otherwise(bits)
    return F.when(allowed, F.lit(False)).otherwise(window_entropy(string) >= bits)


def secret_spans(text: Column) -> Column:
    """All secrets of a text in order of start and kind; none for null and empty texts.

    The patterns' spans always stay; an entropy span that they cover entirely
    is left out.  Each pattern runs only on texts that a cheaper test lets by.
    """
    text = F.coalesce(text, F.lit(""))
    none = F.array().cast("array<struct<start:long,kind:int,end:long,value:string>>")
    lower = F.lower(text)
    names = functools.reduce(lambda a, b: a | b, (lower.contains(w) for w in ("passw", "secret", "token", "api")))
    only = lambda test, found: F.when(test, found).otherwise(none)
    base = F.concat(
        only(names, spans(text, ASSIGN, 0, lambda s: F.length(s["value"]) >= 6, value=1)),
        only(text.contains("AKIA"), spans(text, ACCESS, 1)),
        only(text.rlike(HEX), spans(text, HEX, 2)),
    )
    long_ = only(text.rlike(CANDIDATE), spans(text, CANDIDATE, 3, lambda s: suspicious(s["value"])))
    return F.struct(base.alias("base"), long_.alias("long"))


def find_secrets(docs: DataFrame, text: str = "text", to: str = "secrets") -> DataFrame:
    """Add a column with each text's secrets: (start, kind number, end, value).

    Documents keep their rows and columns; one named like the new one is
    replaced.
    """
    kept = [c for c in docs.columns if c != to]
    spare = unused(docs, "spans")
    found = docs.select(*kept, secret_spans(F.col(text)).alias(spare))
    # How far the patterns' spans reach without a gap from the start of a span.
    reach = lambda s: F.aggregate(
        F.array_sort(f"{spare}.base"), s["start"],
        lambda at, b: F.when(b["start"] <= at, F.greatest(at, b["end"])).otherwise(at),
    )
    more = F.filter(f"{spare}.long", lambda s: reach(s) < s["end"])
    return found.select(*kept, F.array_sort(F.concat(f"{spare}.base", more)).alias(to))


def redacted(text: Column, secrets: Column, mask: str = "[SECRET]") -> Column:
    """The text with every secret replaced; overlapping ones by one mask."""

    def cut(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        before = text.substr((state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(fresh, F.concat(state["out"], before, F.lit(mask))).otherwise(state["out"]).alias("out"),
        )

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    rest = lambda s: F.concat(s["out"], text.substr((s["at"] + 1).cast("int"), F.length(text)))
    return F.when(F.size(secrets) > 0, F.aggregate(secrets, start, cut, rest)).otherwise(text)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, places, and a digest of the patterns' places."""
    docs = find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    places = lambda some: F.array_join(F.transform(some, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")
    return docs.select(
        "doc_id",
        number(0).alias("n_assign"), number(1).alias("n_access"), number(2).alias("n_hex"),
        F.sha2(places(F.filter("secrets", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        places("secrets").alias("spans"),
    )
