"""Secrets in texts: known forms, and strings too random to be words.

Built-in functions only. Three forms are known by their pattern: a value given to a name
like ``password`` or ``api_key``, access key ids, and long lower-case hexadecimal strings.
Beyond these, every long run of one character class is a candidate. A window slides over
it, and the number of uses of each character is kept up to date as one character enters and
one leaves. Random strings reach a Shannon entropy that words, numbers and paths do not.
Candidates on the allow-list are left out.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SHORTEST_VALUE = 8
ACCESS_KEY = "AKIA[A-Z0-9]{12,}"
HEX_STRING = "[0-9a-f]{32,}"


@dataclass(frozen=True)
class RandomStrings:
    """Strings of one character class with a window of at least ``entropy`` bits a character."""

    kind: str
    characters: str
    entropy: float


WINDOW = 24
#: Ten digits reach at most 3.32 bits, so numbers never count as random hexadecimal strings.
CLASSES = (RandomStrings("random_hex", "0-9A-Fa-f", 3.35), RandomStrings("random_text", "A-Za-z0-9+/_=-", 4.0))

#: Harmless strings that look random: words and paths without a digit, UUIDs, written-out alphabets.
ALLOWED = ("^[^0-9]*$", "(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$", "(?i)abcdefghij", "0123456789")


def places(text: Column, pattern: str, wanted: Callable[[Column], Column], group: int = 0) -> Column:
    """Start, end and ``group`` of the leftmost non-overlapping matches whose group is ``wanted``.

    Places count code points from 0; the end is exclusive. NULL without any match.
    """
    matches, groups = (F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, group))
    pieces = F.arrays_zip(F.split(text, pattern).alias("before"), matches.alias("match"), groups.alias("group"))
    nothing = F.array().cast("array<struct<start:int,end:int,group:string>>")

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["before"])
        end = start + F.length(F.coalesce(piece["match"], F.lit("")))  # no match follows the last piece
        place = F.struct(start.alias("start"), end.alias("end"), piece["group"].alias("group"))
        keep = piece["match"].isNotNull() & wanted(piece["group"])
        return F.struct(end.alias("at"), F.when(keep, F.concat(state["places"], F.array(place))).otherwise(state["places"]).alias("places"))

    start = F.struct(F.lit(0).alias("at"), nothing.alias("places"))
    return F.when(F.rlike(text, F.lit(pattern)), F.aggregate(pieces, start, add, lambda state: state["places"]))


def highest_entropy(text: Column) -> Column:
    """The highest Shannon entropy, in bits a character, of any ``WINDOW`` characters of an ASCII text."""
    codes = F.transform(F.split(text, ""), lambda c: F.ascii(c))
    leaving = F.concat(F.array_repeat(F.lit(-1), WINDOW), codes)
    steps = F.slice(F.arrays_zip(codes.alias("enters"), leaving.alias("leaves")), F.lit(1), F.length(text))
    weight = F.array(*(F.lit(n * math.log2(n) if n else 0.0) for n in range(WINDOW + 2)))  # of a character used n times

    def move(state: Column, step: Column) -> Column:
        gone = F.transform(state["uses"], lambda n, code: n - (code == step["leaves"]).cast("int"))
        uses = F.transform(state["uses"], lambda n, code: n - (code == step["leaves"]).cast("int") + (code == step["enters"]).cast("int"))
        less = F.when(step["leaves"] < 0, 0.0).otherwise(
            weight[F.get(state["uses"], step["leaves"])] - weight[F.get(state["uses"], step["leaves"]) - 1])
        more = weight[F.get(gone, step["enters"]) + 1] - weight[F.get(gone, step["enters"])]
        total, read = state["total"] - less + more, state["read"] + 1
        entropy = F.when(read >= WINDOW, F.lit(math.log2(WINDOW)) - total / WINDOW).otherwise(0.0)
        return F.struct(uses.alias("uses"), total.alias("total"), read.alias("read"), F.greatest(state["highest"], entropy).alias("highest"))

    start = F.struct(F.array_repeat(F.lit(0), 128).alias("uses"), F.lit(0.0).alias("total"), F.lit(0).alias("read"), F.lit(0.0).alias("highest"))
    return F.aggregate(steps, start, move, lambda state: state["highest"])


def find_secrets(docs: DataFrame, allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """``docs(text)`` with ``secrets``: kind, start and end of each, ordered by start.

    Kinds are ``assign``, ``access``, ``hex``, ``random_hex`` and ``random_text``, in this
    order where starts are equal. Random strings that match a pattern of ``allowed`` or
    overlap a secret of an earlier kind are left out. Of a failing assignment (a value of
    under eight characters) no part is looked at again. NULL and empty texts have none.
    Rows stay as they are, repeated ones too; a column named ``secrets`` is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    always = lambda match: F.lit(True)
    known = [("assign", places(text, ASSIGNMENT, lambda value: F.length(value) >= SHORTEST_VALUE, group=2)),
             ("access", places(text, ACCESS_KEY, always)), ("hex", places(text, HEX_STRING, always))]

    def random(match: Column, strings: RandomStrings) -> Column:
        harmless = F.lit(False)
        for pattern in allowed:
            harmless = harmless | F.rlike(match, F.lit(pattern))
        return F.when(harmless, False).otherwise(highest_entropy(match) >= strings.entropy)

    found = [*known, *((s.kind, places(text, f"[{s.characters}]{{{WINDOW},}}", lambda m, s=s: random(m, s))) for s in CLASSES)]

    def labelled(rank: int, kind: str, spans: Column) -> Column:
        secrets = F.transform(spans, lambda p: F.struct(p["start"].alias("start"), F.lit(rank).alias("rank"), p["end"].alias("end"), F.lit(kind).alias("kind")))
        return F.coalesce(secrets, F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>"))

    by_kind = [labelled(rank, kind, spans) for rank, (kind, spans) in enumerate(found)]
    own = [F.col(f"`{c}`") for c in docs.columns if c != "secrets"]
    spans = docs.select(*own, F.concat(*by_kind).alias("secrets"))
    overlapped = lambda s: F.exists("secrets", lambda other: (other["rank"] < s["rank"]) & (other["start"] < s["end"]) & (s["start"] < other["end"]))
    kept = F.filter("secrets", lambda s: (s["rank"] < len(known)) | ~overlapped(s))
    return spans.select(*own, F.transform(F.array_sort(kept), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("secrets"))
