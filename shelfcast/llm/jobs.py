"""The operators applied to the tables of a folder; each job takes (spark, base_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import contamination, credentials, lines, nearest, passages, personal_data, repeats, runs, simhash, spans, subwords, token_store, toxicity
from shelfcast.session import new_work_dir
from shelfcast.sources.tables import read_table


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document; one fifth of the ids is never learned from, to measure the model on."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit_toxicity(docs, read_table(spark, base_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's fingerprint of three-word shingles and its group of near copies."""
    found = simhash.near_duplicates(read_table(spark, base_dir, "documents"), shingle_words=3, max_bits=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding, over components in steps of 1/256."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = read_table(spark, base_dir, "embeddings").where(finite).select("vec_id", whole.alias("values"))
    return nearest.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items that documents repeat, in whole or nearly so, with their passages in any order."""
    return contamination.contaminated(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents written as token ids and read back: place, number and checksum of each one's ids.

    The tokenizer is byte_bpe_50k.json in the folder that the environment variable TOKENIZER_DIR names.
    """
    path = new_work_dir(spark, "tokens")
    token_store.write_tokens(read_table(spark, base_dir, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_store.token_checksums(spark, path)


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: their number by kind, their places, and a checksum of those that need no counterpart."""
    return span_report(credentials.find_credentials(read_table(spark, base_dir, "documents")), ["assign", "access", "hex"])


def span_report(found: DataFrame, kinds: list[str]) -> DataFrame:
    """doc_id, the number of base spans of each kind, the SHA-256 of the base spans as text, and all spans as text."""
    def count(kind: str):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, kinds), F.sha2(spans.as_text(F.col("base")), 256).alias("base_sha256"), spans.as_text(F.col("spans")).alias("spans"))


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data of every document: its number by kind, its places, and a checksum of the fixed forms."""
    found = personal_data.find_personal_data(read_table(spark, base_dir, "documents"))
    return span_report(found, personal_data.KINDS)


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text less the lines that earlier documents or lines hold, up to one word."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return lines.without_repeated_lines(docs)


def sampled_segmentations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two distinct random segmentations of every document, for training that sees words cut in more than one way.

    The vocabulary is piece_bpe_32k.model in the folder that the environment variable TOKENIZER_DIR names.
    """
    return subwords.encode_samples(read_table(spark, base_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones in strings of 50 bytes, and a checksum of what is left."""
    found = repeats.remove_repeats(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document of docs: how many periodic runs it has, the longest one, and checksums of all runs and of the collapsed text."""
    found = runs.find_runs(docs)
    longest = F.element_at(F.array_sort("runs", lambda a, b: F.when(a["length"] != b["length"], F.sign(b["length"] - a["length"])).when(
        a["start"] != b["start"], F.sign(a["start"] - b["start"])).otherwise(F.sign(a["period"] - b["period"])).cast("int")), 1)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = found.withColumn("longest", F.when(F.size("runs") > 0, longest))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.expr("longest.length * 1000 div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def documents_without_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document stand in passages of 50 words that earlier ones hold, and a checksum of the others."""
    found = passages.remove_passages(read_table(spark, base_dir, "documents"))
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda n, r: n + r["length"])
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
