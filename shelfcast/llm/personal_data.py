"""Personal data in texts: fixed forms, and look-alikes that boosted trees tell from other numbers."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.spans import find_spans, listed, overlapping, with_added

#: The looks behind keep a failed try from being repeated at each character of a long run; ++ and }+ keep long matches off the stack.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)"
CARD = r"[0-9](?:[\x20-]?[0-9]){13,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Whatever might be a number of a person, and mail addresses that are written out.
NUMBER = r"[+(]{0,2}[0-9](?:[\x20()./-]{0,3}[0-9]){5,}+"
WRITTEN = r"(?i)\b[a-z0-9._%+-]{1,64}\x20?[\[(]\x20?at\x20?[\])]\x20?[a-z0-9-]{1,63}(?:\x20?(?:\.|[\[(]\x20?dot\x20?[\])])\x20?[a-z0-9-]{2,63}){1,4}"

PRECISION = 0.95  # on examples not used in the fit, for the thresholds
KINDS = ["email", "ip", "card", "phone"]


def digits(s: Column) -> Column:
    return F.regexp_replace(s, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether the digits, every second one from the right doubled and its own digits summed, add up to a multiple of ten."""
    turned = F.reverse(number)

    def share(i: Column) -> Column:
        digit = F.substring(turned, i + 1, F.lit(1)).cast("int") * (i % 2 + 1)
        return F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.transform(F.sequence(F.lit(0), F.length(number) - 1), share), F.lit(0), lambda a, b: a + b) % 10 == 0


def features(s: Column) -> list[Column]:
    """What the trees see of a candidate: its form less a leading plus, which only the fixed forms need, and the words before it."""
    match, before = F.regexp_replace(s["match"], "^[+(]+", ""), F.lower(s["before"])
    parts = F.filter(F.split(match, "[^0-9]+"), lambda p: p != "")
    cues = ("(tel|phone|call|mobile?|fax|ruf|text|number is|reach|ring)[a-z]*[.:]?( me| us| at| on| him| her)* *[+(]*$", "card|visa|iban|konto|account|carte",
            "ip|host|server|addr", "mail|contact|write", r"(order|invoice|section|pages?|version|isbn|date|serial|part|no\.|id|#|on|in|from|since) *[:#]? *$")
    return [F.length(digits(match)).alias("digits"), F.length(match).alias("chars"), F.size(parts).alias("groups"),
            F.coalesce(F.array_max(F.transform(parts, F.length)), F.lit(0)).alias("longest"),
            F.size(F.split(match, r"\.")).alias("dots"), F.size(F.split(match, r"[()\[]")).alias("brackets"),
            F.size(F.split(match, "-")).alias("dashes"), F.size(F.split(match, " ")).alias("blanks"), F.size(F.split(match, r"\. ")).alias("stops"),
            F.regexp_like(match, F.lit(r"^((19|20)[0-9]{2}[./-]|[0-9]{1,2}[./-][0-9]{1,2}[./-](19|20)?[0-9]{2}\b)")).cast("int").alias("dated"),
            F.regexp_like(before, F.lit("[a-z0-9]$")).cast("int").alias("attached"),
            *(F.regexp_like(before, F.lit(c)).cast("int").alias(f"cue{i}") for i, c in enumerate(cues))]


def likely(candidates: DataFrame, examples: DataFrame, precision: float = PRECISION) -> DataFrame:
    """The rows of candidates (key, start, rank, end, kind, known, and the features) that trees take for personal data.

    The trees learn from examples (label, kind, and the features) alone, so a candidate is judged alike whatever else its
    table holds. Each kind's threshold is the lowest score from which on so great a share of the examples not used in the
    fit is labelled 1. Candidates that a fixed form covers (known) are not returned.
    """
    names = [c for c in candidates.columns if c not in ("key", "start", "rank", "end", "kind", "known")]
    vectors = VectorAssembler(inputCols=names, outputCol="features")
    rows = vectors.transform(examples.withColumn("fit", F.pmod(F.xxhash64("key", "start"), F.lit(4)) > 0)).coalesce(1).checkpoint()
    trees = GBTClassifier(maxIter=10, maxDepth=4, seed=11).fit(rows.where("fit"))
    score = vector_to_array("probability")[1]
    steps = trees.transform(rows.where("not fit")).groupBy("kind", F.floor(score * 100).alias("step")).agg(
        F.sum("label").alias("right"), F.count("*").alias("all")).collect()  # up to 101 rows of each kind
    chosen = F.lit(False)
    for kind in {r.kind for r in steps}:
        right, count, threshold = 0.0, 0, None
        for row in sorted((r for r in steps if r.kind == kind), key=lambda r: -r.step):
            right, count = right + row.right, count + row["all"]
            if right >= precision * count:
                threshold = row.step / 100
        if threshold is not None:
            chosen = chosen | ((F.col("kind") == kind) & (score >= max(threshold, 0.5)))
    return trees.transform(vectors.transform(candidates.where("not known"))).where(chosen).select(candidates.columns)


def example_texts() -> list[tuple[str, float]]:
    """Made-up texts, labelled 1 if their number or written-out address belongs to a person."""
    numbers = ("{a} {b} {c}", "1 {a} {b} {c}", "1-{a}-{b}-{c}", "{a}-{b}-{c}", "({a}) {b}-{c}", "{a}.{b}.{c}", "49 {a} {b}{c}", "0{a} {b}{c}", "44 ({a}) {b}-{c}")
    others = ("{c}-0{d}-1{d}", "1{d}.0{d}.20{e}", "{d}/{d}/20{e}", "{d}.{d} - {c}", "{c}{b}{c}{a}", "978-{d}-{c}-{b}-{d}", "{a}.{b}{c}", "20{e}-20{e} {a}", "{c} {c} {c} {c} {c}", "{a}{b}")
    people, hosts = ("jane", "j.doe", "info", "max_m", "sales-team"), ("example", "mail-host", "uni", "shop24")
    made = []
    for i in range(12):
        values = {"a": 200 + 37 * i, "b": 310 + 41 * i, "c": 1990 + 379 * i, "d": 1 + i % 9, "e": 10 + i}
        made += [(f"{cue} {form.format(**values)} today", 1.0) for form in numbers for cue in ("call", "phone", "Tel.", "mobile:", "my number is", "call phone", "text me at")]
        made += [(f"{cue} {form.format(**values)} of it", 0.0) for form in others for cue in ("on", "section", "order", "pages", "version", "the", "total:")]
        made += [(f"{cue} {people[i % 5]}{form.format(hosts[i % 4])}", 1.0) for cue in ("write to", "contact", "ask", "by")
                 for form in (" (at) {} (dot) com", "(at){}(dot)org", " [at] {} [dot] net", " (at) {}.com", "[at]{}.co.uk")]
        made += [(f"{verb} (at) {place}. {word} {i}", 0.0) for verb in ("meet", "arrive", "look") for place in ("noon", "home", "gate7") for word in ("then", "after")]
    return made


def matched(docs: DataFrame) -> DataFrame:
    """doc_id, key, base, and the matches of the wide patterns (numbers, written) of every row of docs."""
    text, t = F.coalesce("text", F.lit("")), F.col("t")
    none = find_spans(F.lit(""), IP)
    where = lambda char, spans: F.when(F.contains(t, F.lit(char)), spans).otherwise(none)
    length = lambda s: F.length(digits(s["match"]))
    return docs.select("doc_id", text.alias("t")).select(
        "doc_id", F.xxhash64("doc_id", "t").alias("key"),
        listed(email=where("@", find_spans(t, EMAIL)),
               ip=where(".", F.filter(find_spans(t, IP), lambda s: F.forall(F.split(s["match"], r"\."), lambda p: p.cast("double") <= 255))),
               card=F.filter(find_spans(t, CARD), lambda s: (length(s) <= 19) & passes_luhn(digits(s["match"]))),
               phone=where("+", F.filter(find_spans(t, PHONE), lambda s: length(s).between(10, 15)))).alias("base"),
        find_spans(t, NUMBER).alias("numbers"), F.when(F.regexp_like(t, F.lit(r"(?i)[\[(]\x20?at")), find_spans(t, WRITTEN)).otherwise(none).alias("written"))


def candidates(rows: DataFrame) -> DataFrame:
    """Each match of the wide patterns in rows of matched(), whether a base span overlaps it (known), and its features."""
    def wide(name: str, rank: int, kind: str) -> DataFrame:
        # judged inside the row, so that no candidate carries all base spans of a long text along
        s = F.col("c.span")
        return rows.select("key", F.explode(overlapping(F.col(name), F.col("base"))).alias("c")).select(
            "key", s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind"),
            F.col("c.overlaps").alias("known"), *features(s))

    return wide("numbers", len(KINDS), "number").union(wide("written", len(KINDS) + 1, "written")).distinct()


def find_personal_data(docs: DataFrame, examples: DataFrame | None = None) -> DataFrame:
    """doc_id, base and spans (arrays of start, rank, end, kind) of every row of docs (doc_id, text).

    base has the fixed forms: email, ip (parts up to 255), card (14 to 19 digits that pass the Luhn check) and phone
    (10 to 15 digits after a plus). spans adds the kinds number and written: candidates from wide patterns, apart from
    the base spans, that the trees of likely() select. The trees are fitted on examples (text, label: 1 if its candidates
    are personal data, else 0), a bounded table of labelled snippets, by default example_texts(). A null text counts as
    empty; repeated rows repeat; the work grows with a text's length, not with its square.
    """
    rows = matched(docs).checkpoint()
    if examples is None:
        examples = docs.sparkSession.createDataFrame(example_texts(), "text string, label double")
    examples = examples.select(F.struct("text", "label").alias("doc_id"), "text")
    labelled = matched(examples).checkpoint()
    labelled = candidates(labelled).join(labelled.select("key", F.col("doc_id.label").alias("label")).distinct(), "key")
    return with_added(rows.select("doc_id", "key", "base"), likely(candidates(rows), labelled)).select("doc_id", "base", "spans")
