"""Lines that repeat earlier ones, long lines also but for one word, across all documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import running

MIN_WORDS = 5  # of lines that may differ in a word: it leaves at least four fifths of them


def half_keys(words: Column) -> Column:
    """Hashes of a line's first and last words, as many as half of the line's words or half of one word fewer."""
    n = F.size(words)
    halves = F.array_distinct(F.array(F.floor(n / 2).cast("int"), F.floor((n - 1) / 2).cast("int")))
    return F.flatten(F.transform(halves, lambda m: F.array(F.xxhash64(F.lit(1), m, F.slice(words, 1, m)), F.xxhash64(F.lit(2), m, F.slice(words, n - m + 1, m)))))


def variants(words: Column) -> Column:
    """(key, role) of all that a line shares with lines one edit away.

    role 0: the line without its i-th word, and i, for lines with another word there; role 1: the line without its i-th
    word, for lines one word shorter; role 2: the line itself, for lines one word longer. A list of words is hashed as the
    exclusive or of its words' hashes with their places, so each variant follows from the one before.
    """
    n = F.size(words)
    word = lambda i, place: F.xxhash64(F.element_at(words, i), place)
    whole = F.aggregate(F.sequence(F.lit(1), n), F.lit(0).cast("long"), lambda a, i: a.bitwiseXOR(word(i, i)))
    # without the first word all others move up by one; then one word after the other moves back
    first = F.aggregate(F.sequence(F.lit(2), n), F.lit(0).cast("long"), lambda a, i: a.bitwiseXOR(word(i, i - 1)))
    moved = running(F.sequence(F.lit(1), n - 1), first, lambda rest, i: rest.bitwiseXOR(word(i, i)).bitwiseXOR(word(i + 1, i)))

    def without(rest: Column, i: Column) -> Column:
        return F.array(F.struct(F.xxhash64(rest, i).alias("key"), F.lit(0).alias("role")), F.struct(rest.alias("key"), F.lit(1).alias("role")))

    return F.array_append(F.flatten(F.transform(F.array_prepend(moved, first), without)), F.struct(whole.alias("key"), F.lit(2).alias("role")))


def one_edit_apart(a: Column, b: Column) -> Column:
    """Whether two lists of words differ in one word that is replaced, added or missing."""
    same = F.aggregate(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), F.struct(F.lit(0).alias("n"), F.lit(True).alias("go")),
                       lambda s, x: F.struct((s["n"] + F.when(s["go"] & x, 1).otherwise(0)).alias("n"), (s["go"] & x).alias("go")), lambda s: s["n"])
    rest = lambda words, skip: F.slice(words, same + 1 + skip, F.size(words) + 1)
    return (rest(a, 1) == rest(b, 1)) | (rest(a, 1) == rest(b, 0)) | (rest(a, 0) == rest(b, 1))


def without_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """docs (doc_id, text, ...) with text less the lines that repeat an earlier line, and dropped_lines.

    Lines part at newlines and are compared by their words between spaces. Earlier means a smaller doc_id, then an
    earlier line; the first line of its kind stays. Lines of at least min_words words also go if they repeat such a line
    but for one word; in shorter ones a word is too large a share, so they go only if all words are equal. Blank lines stay.
    Texts may become empty; null texts stay null. Equal rows are treated alike, so both keep their lines. A column
    dropped_lines of docs is replaced.

    Equal lines are first reduced to one. Lines one edit apart agree in their first or last half; only lines that share
    such a half go on to the deletion neighbourhood: each emits all of its variants with a word deleted, and for each
    variant the earliest line is found by aggregation, never by pairing all that share it. Pairs with that earliest line
    are then compared in full.
    """
    docs = docs.drop("dropped_lines")
    text_key = F.xxhash64("text")
    split_line = lambda line: F.filter(F.split(line, " "), lambda w: w != "")

    def hashed(words: Column) -> Column:
        line = F.struct(F.xxhash64(words).alias("line"), F.when(F.size(words) >= min_words, half_keys(words)).alias("halves"))
        return F.when(F.exists(words, lambda w: F.regexp_like(w, F.lit(r"[^\s\p{Z}]"))), line)

    # kept as one row for each text: rows for each line would take twice the room
    texts = docs.select("doc_id", text_key.alias("text_key"), F.transform(F.transform(F.split("text", "\n"), split_line), hashed).alias("lines")).checkpoint()
    lines = texts.select("doc_id", "text_key", F.posexplode("lines").alias("place", "of")).where("of is not null").select("doc_id", "text_key", "place", "of.*")
    place = F.struct("doc_id", "text_key", "place")
    kinds = lines.groupBy("line").agg(F.min(place).alias("first"), F.first("halves").alias("halves")).checkpoint()

    halves = kinds.select("line", "first", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("line").alias("a"), F.max("line").alias("b")).where("a <> b").select("half")
    close = halves.join(shared, "half", "left_semi").groupBy("first.doc_id", "first.text_key").agg(
        F.collect_set(F.struct("line", "first")).alias("close")).withColumnsRenamed({"doc_id": "its_id", "text_key": "its_key"})
    same_text = F.col("doc_id").eqNullSafe(F.col("its_id")) & (text_key == F.col("its_key"))
    worded = (docs.select("doc_id", "text").join(close, same_text).dropDuplicates(["its_id", "its_key"])
              .select(F.split("text", "\n").alias("all"), F.explode("close").alias("c"))
              .select("c.line", "c.first", F.get("all", F.col("c.first.place")).alias("text"))
              .orderBy("first").select(F.monotonically_increasing_id().alias("order"), "line", "text")).checkpoint()

    # words as a column of their own: inside the steps over them the line would be split again for each word
    near = worded.select("order", split_line("text").alias("words")).select(
        "order", F.explode(variants(F.col("words"))).alias("v")).select("order", "v.*")
    least = lambda role: F.min(F.when(F.col("role") == role, F.col("order"))).alias(f"role{role}")
    leaders = near.groupBy("key").agg(*map(least, range(3)))
    leader = F.when(F.col("role") == 0, F.col("role0")).when(F.col("role") == 1, F.col("role2")).otherwise(F.col("role1"))
    pairs = near.join(leaders, "key").select("order", leader.alias("leader")).where("leader < order").distinct()
    repeats = (pairs.join(worded, "order").join(worded.select(F.col("order").alias("leader"), F.col("text").alias("other")), "leader")
               .where(one_edit_apart(split_line("text"), split_line("other"))).select("line", F.lit(True).alias("near")).distinct())

    judged = lines.drop("halves").join(kinds.drop("halves").join(repeats, "line", "left"), "line")
    gone = judged.where(F.col("near").isNotNull() | (F.col("first") != place)).groupBy("doc_id", "text_key").agg(F.collect_set("place").alias("gone"))
    its_id, its_key, places, split = (name + "_" * max(map(len, docs.columns)) for name in ("id", "key", "places", "lines"))  # longer than any name in docs
    gone = gone.withColumnsRenamed({"doc_id": its_id, "text_key": its_key, "gone": places})
    joined = docs.join(gone, F.col("doc_id").eqNullSafe(F.col(its_id)) & (text_key == F.col(its_key)), "left").withColumn(
        split, F.when(F.col(places).isNotNull(), F.split("text", "\n")))
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size(split) - 1), places), lambda i: F.get(split, i))
    text = F.when(F.col(places).isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return joined.select(*(text.alias(c) if c == "text" else F.col(c) for c in docs.columns), F.coalesce(F.size(places), F.lit(0)).alias("dropped_lines"))
