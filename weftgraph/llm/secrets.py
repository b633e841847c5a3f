"""Secrets in texts, with weak candidates told by the parts of a credential around them.

A credential has up to three parts: an identifier (who), a secret (the proof) and an
endpoint (where).  Some spans are sure signs by their form alone.  Others, such as a user
name, a random-looking word or a web address, mean nothing by themselves: they count only
where complementary parts stand in the same scope, a short stretch of text.  Parts and
scopes are intervals of their text, joined by the blocks of text that they touch.  A block
has room for few parts, so pairs grow with the text and not with its square.

Everything runs as DataFrame functions.  The places of spans come from lengths: those of
the matches and those of the gaps between them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored
from .tables import plain_text

_SETS = r"""["']?\x20*[:=]\x20*["']?"""


@dataclass(frozen=True)
class Kind:
    """A form of span: matches of ``pattern`` whose ``group`` passes ``test``.  ``sure`` ones are always reported."""

    name: str
    part: str
    pattern: str
    group: int
    test: Callable[[Column], Column]
    sure: bool = False


def _at_least(n: int) -> Callable[[Column], Column]:
    return lambda value: F.length(value) >= n


def _mixed(value: Column) -> Column:
    """Whether a word mixes small letters, capitals and digits, as generated keys do."""
    return value.rlike("[a-z]") & value.rlike("[A-Z]") & value.rlike("[0-9]")


#: All kinds, in the order in which spans that begin together are listed.
KINDS = [
    Kind("assign", "secret", rf"(?i:password|passwd|secret|token|api_?key){_SETS}([A-Za-z0-9+/_.=-]+)", 1,
         _at_least(12), sure=True),
    Kind("access", "identifier", "AKIA[A-Z0-9]+", 0, _at_least(18), sure=True),
    Kind("hex", "secret", "(?<![0-9a-f])[0-9a-f]{16,}", 0, _at_least(16), sure=True),
    Kind("login", "identifier", rf"(?i:user_?name|user|login|client_?id|access_?key_?id){_SETS}([A-Za-z0-9+/_.@=-]+)", 1,
         _at_least(3)),
    Kind("random", "secret", "(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}", 0, _mixed),
    Kind("endpoint", "endpoint",
         rf"(?i:(?:https?|ftp|ssh|postgres|postgresql|mysql|mongodb|redis|amqp|s3)://|(?:host|server|endpoint){_SETS})"
         r"([A-Za-z0-9._:-]+)", 1, _at_least(3)),
]
#: Parts with at most this many characters between them share a scope.
SCOPE = 200
BLOCK = 512
#: What the complementary parts of a weak candidate must weigh: one sure part, or two weak ones of different kinds.
SURE, WEAK, ENOUGH = 2, 1, 2


def _measured(text: Column, nr: int) -> Column:
    """For every match of a kind: the length of the gap before it, its own length, and whether it passes."""
    kind = KINDS[nr]
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.group))
    found = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"), matches.alias("whole"), values.alias("value"))
    return F.transform(F.slice(found, F.lit(1), F.size(matches)), lambda m: F.struct(
        F.lit(nr).alias("kind"), F.length(m["gap"]).alias("gap"), F.length(m["whole"]).alias("size"),
        kind.test(m["value"]).alias("passes")))


def _blocks(first: Column, last: Column) -> Column:
    return F.explode(F.sequence(F.floor(F.greatest(first, F.lit(0)) / BLOCK), F.floor(last / BLOCK)))


def linked(spans: DataFrame) -> DataFrame:
    """The weak ones among ``spans (row, kind, start, end, part, sure)`` that complementary parts support.

    A span that overlaps a sure one is part of it and not reported again.
    """
    parts = spans.select("row", F.col("part").alias("other"), F.col("sure").alias("other_sure"),
                         F.col("start").alias("p"), F.col("end").alias("q")).withColumn("block", _blocks(F.col("p"), F.col("q")))
    weak = spans.where("NOT sure").withColumn("block", _blocks(F.col("start") - SCOPE, F.col("end") + SCOPE))
    apart = (F.col("q") <= F.col("start")) | (F.col("p") >= F.col("end"))
    near = weak.join(parts, ["row", "block"]).where((F.col("p") <= F.col("end") + SCOPE) & (F.col("q") >= F.col("start") - SCOPE))
    weight = F.when(F.col("other_sure"), SURE).otherwise(WEAK)
    complements = [F.coalesce(F.max(F.when(apart & (F.col("other") == part) & (F.col("part") != part), weight)), F.lit(0))
                   for part in ("identifier", "secret", "endpoint")]
    return (near.groupBy("row", "kind", "start", "end")
            .agg(sum(complements).alias("support"), F.max(~apart & F.col("other_sure")).alias("inside"))
            .where((F.col("support") >= ENOUGH) & ~F.col("inside")).select("row", "kind", "start", "end"))


def find_secrets(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, spans)`` of every row: its spans ``(start, end, kind, sure)``, by start and then by kind.

    Places count code points from 0, with the end left out.  Matches of one kind don't
    overlap; those of different kinds may.  Texts without spans, null and empty ones
    included, get an empty list.  Repeated rows and null ids keep a row each.
    """
    text = plain_text(text_col)
    # Written row numbers stay the same for all that follows.
    measured = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                                  F.concat(*[_measured(text, nr) for nr in range(len(KINDS))]).alias("found")), "secret-spans")
    so_far = Window.partitionBy("row", "kind").orderBy("nr").rowsBetween(Window.unboundedPreceding, 0)
    parts = F.array(*[F.struct(F.lit(k.name).alias("name"), F.lit(k.part).alias("part"), F.lit(k.sure).alias("sure"))
                      for k in KINDS])
    spans = (measured.select("row", F.posexplode("found").alias("nr", "m")).select("row", "nr", "m.*")
             .withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far)).where("passes")
             .withColumn("start", F.col("end") - F.col("size"))
             .select("row", "kind", "start", "end", F.get(parts, F.col("kind")).alias("of")).select("*", "of.part", "of.sure"))
    spans = stored(spans.drop("of"), "secret-parts")
    reported = spans.where("sure").select("row", "kind", "start", "end").unionByName(linked(spans))
    lists = reported.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("spans"))
    named = F.transform("spans", lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.get(parts, s["kind"])["name"].alias("kind"),
        F.get(parts, s["kind"])["sure"].alias("sure")))
    empty = F.array().cast("array<struct<start:bigint,end:bigint,kind:string,sure:boolean>>")
    return (measured.select("row", "id").join(lists, "row", "left")
            .select(F.col("id").alias(id_col), F.coalesce(named, empty).alias("spans")))
