"""Places of regular expressions in texts, as columns. Places count characters (code points); ends are exclusive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import running

CONTEXT = 24  # characters before a match that are kept with it


def find_spans(text: Column, pattern: str, group: int = 0) -> Column:
    """Array of (start, end, match, part, before) of the pattern's leftmost non-overlapping matches.

    part is the match's group of that number, before the text between it and the match before it, as far as CONTEXT.
    The texts between the matches and the matches themselves take turns, so their lengths add up to the places.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match"),
                         (F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found).alias("part"))
    steps = F.filter(steps, lambda x: x["match"].isNotNull())
    ends = running(F.transform(steps, lambda x: F.length(x["gap"]) + F.length(x["match"])), F.lit(0), lambda end, size: end + size)
    spans = F.zip_with(steps, ends, lambda x, end: F.struct(
        (end - F.length(x["match"])).alias("start"), end.alias("end"), x["match"].alias("match"), x["part"].alias("part"),
        F.right(x["gap"], F.lit(CONTEXT)).alias("before")))
    kind = "array<struct<start:int,end:int,match:string,part:string,before:string>>"
    return F.when(F.regexp_like(text, F.lit(pattern)), spans).otherwise(F.array().cast(kind))


def overlapping(spans: Column, others: Column) -> Column:
    """Array of (span, overlaps): each of spans by start, and whether one of others shares a character with it."""
    own = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(1).alias("own"), s["end"].alias("end"), s.alias("span")))
    rest = F.transform(others, lambda s: F.struct(s["start"].alias("start"), F.lit(0).alias("own"), s["end"].alias("end"), F.lit(None).alias("span")))

    def marked(all_spans: Column) -> Column:
        # an overlapping one starts no later and ends after the start, or it is the next one and starts before the end
        ended = running(all_spans, F.lit(0), lambda end, s: F.when(s["own"] == 0, F.greatest(end, s["end"])).otherwise(end))
        ahead = F.reverse(running(F.reverse(all_spans), F.lit((1 << 31) - 1), lambda start, s: F.when(s["own"] == 0, s["start"]).otherwise(start)))
        steps = F.filter(F.arrays_zip(all_spans.alias("s"), ended.alias("ended"), ahead.alias("ahead")), lambda x: x["s"]["own"] == 1)
        return F.transform(steps, lambda x: F.struct(x["s"]["span"].alias("span"), (
            (x["ended"] > x["s"]["start"]) | (x["ahead"] < x["s"]["end"])).alias("overlaps")))

    return F.transform(F.array(F.array_sort(F.concat(own, rest))), marked)[0]


def listed(**kinds: Column) -> Column:
    """One array of (start, rank, end, kind) of several arrays of spans, ordered by start, then by the kinds as listed."""
    def tagged(spans: Column, rank: int, kind: str) -> Column:
        return F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")))

    return F.array_sort(F.concat(*(tagged(spans, rank, kind) for rank, (kind, spans) in enumerate(kinds.items()))))


def as_text(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def with_added(rows: DataFrame, added: DataFrame) -> DataFrame:
    """rows (key, base, ...) with spans: base and the spans that added (key, start, rank, end, kind) holds for the key."""
    more = added.groupBy("key").agg(F.collect_set(F.struct("start", "rank", "end", "kind")).alias("more"))
    return rows.join(more, "key", "left").withColumn(
        "spans", F.when(F.col("more").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", "more")))).drop("more")
