"""Secrets in texts: passwords and keys by their form, and the loose parts of one credential by standing together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.spans import find_spans, listed, with_added

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
#: Forms that say little alone: a named account, forty mixed letters and digits, a service address.
ACCOUNT = r"""(?i)\b(?:user(?:name)?|login|account|client_?id|key_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{4,}"""
OPAQUE = r"(?<![A-Za-z0-9+/=])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"
ENDPOINT = r"""(?i)\b[a-z][a-z0-9+.-]{1,15}://[^\s/?#"'<>]+"""
SCOPE = 400  # characters within which the parts of one credential start

ROLES = {"assign": "secret", "access": "identifier", "hex": "secret", "account": "identifier", "opaque": "secret", "endpoint": "endpoint"}


def find_credentials(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """doc_id, base and spans (arrays of start, rank, end, kind) of every row of docs (doc_id, text).

    base has the kinds that are reported wherever they stand: assign (a named secret of 8 characters or more), access
    (access key ids) and hex. spans adds the weak kinds account, opaque and endpoint, but only where their counterparts
    start within scope characters: a secret beside an account, an identifier beside an opaque string, and both beside
    an endpoint. A null text counts as empty; repeated rows repeat.

    The counterparts are found by an interval join: places are cut into bins as wide as the scope, each bin keeps the
    first and last start of each role, and a weak span looks at its own bin and the two beside it. So a span never meets
    all others of a text, however many there are.
    """
    text = F.coalesce("text", F.lit(""))
    lower = F.lower("t")
    named = F.exists(F.array(*map(F.lit, ("password", "passwd", "secret", "token", "api_key", "apikey"))), lambda w: F.contains(lower, w))
    none = find_spans(F.lit(""), HEX)
    rows = docs.select("doc_id", text.alias("t")).select(
        "doc_id", F.xxhash64("doc_id", "t").alias("key"),
        listed(assign=F.when(named, F.filter(find_spans(F.col("t"), ASSIGN, 2), lambda s: F.length(s["part"]) >= 8)).otherwise(none),
               access=F.when(F.contains("t", F.lit("AKIA")), find_spans(F.col("t"), ACCESS)).otherwise(none),
               hex=find_spans(F.col("t"), HEX),
               account=F.when(F.regexp_like("t", F.lit("[:=]")), find_spans(F.col("t"), ACCOUNT)).otherwise(none),
               opaque=find_spans(F.col("t"), OPAQUE),
               endpoint=F.when(F.contains("t", F.lit("://")), find_spans(F.col("t"), ENDPOINT)).otherwise(none)).alias("all")).checkpoint()
    strong = len([k for k in ROLES if k in ("assign", "access", "hex")])
    role = F.element_at(F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair)), F.col("kind"))
    parts = rows.select("key", F.explode("all").alias("s")).select("key", "s.*").withColumn("role", role).withColumn(
        "bin", F.floor(F.col("start") / scope)).distinct()
    bins = parts.groupBy("key", "bin", F.col("role").alias("other")).agg(F.min("start").alias("first"), F.max("start").alias("last"))
    near = (F.col("first") <= F.col("start") + scope) & (F.col("last") >= F.col("start") - scope) & (F.col("other") != F.col("role"))
    weak = parts.where(F.col("rank") >= strong).withColumn("bin", F.explode(F.array(*(F.col("bin") + i for i in (-1, 0, 1)))))
    beside = weak.join(bins, ["key", "bin"]).where(near).groupBy("key", "start", "rank", "end", "kind").agg(F.collect_set("other").alias("others"))
    has = lambda name: F.array_contains("others", name)
    linked = beside.where(((F.col("kind") != "account") | has("secret")) & ((F.col("kind") != "opaque") | has("identifier"))
                          & ((F.col("kind") != "endpoint") | (has("secret") & has("identifier"))))
    base = rows.withColumn("base", F.filter("all", lambda s: s["rank"] < strong)).drop("all")
    return with_added(base, linked.drop("others")).select("doc_id", "base", "spans")
