"""Jobs over the landed sales files: listing, validation, parsing and loading into the history panel."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast import schema as S
from shelfcast.session import new_work_dir
from shelfcast.sources import feed as FD
from shelfcast.sources import layers as L
from shelfcast.sources.tables import max_date, read_table, scalar


def _inputs(spark: SparkSession, base_dir: str):
    return (read_table(spark, base_dir, "landed_feed"), read_table(spark, base_dir, "feed_files"),
            read_table(spark, base_dir, "origin_daily"))


def parse_feed_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed date of every landed line (ISO or day-first dotted; anything else null)."""
    return FD.parse_lines(read_table(spark, base_dir, "landed_feed")).select("file_name", "line_no", "date")


_PARSE_SQL = """COALESCE(
      CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(try_strptime(date_text, '%Y-%m-%d') AS DATE) END,
      CASE WHEN regexp_full_match(date_text, '[0-9]{2}\\.[0-9]{2}\\.[0-9]{4}') THEN TRY_CAST(try_strptime(date_text, '%d.%m.%Y') AS DATE) END)"""

PARSE_FEED_DATES_SQL = f"SELECT file_name, line_no, {_PARSE_SQL} AS date FROM landed_feed"


def list_source_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """CSV sales files waiting directly in the inbox, with size and modification time."""
    return FD.csv_files(read_table(spark, base_dir, "feed_files")).select("file_name", "size_bytes", "modified_at")


LIST_SOURCE_FILES_SQL = """
SELECT file_name, size_bytes, modified_at FROM feed_files WHERE folder = 'inbox' AND suffix(file_name, '.csv')
"""


def validate_feed_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed file: lines, bad dates, missing ids, missing values, repeated lines and late lines."""
    feed, _, panel = _inputs(spark, base_dir)
    FD.check_feed_columns(feed.columns)
    m = max_date(panel)
    lines = FD.parse_lines(feed)
    value_cols = [c for c in feed.columns if c not in ("file_name", "line_no")]
    # Equal lines of a file (nulls equal) form one group; all but the first are repeats.
    dups = lines.groupBy("file_name", *value_cols).agg((F.count(F.lit(1)) - 1).alias("d")) \
        .groupBy("file_name").agg(F.sum("d").alias("duplicate_lines"))
    ids_ok = FD.has_ids()
    date_ok = F.col("date").isNotNull()
    per_file = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~date_ok).alias("bad_date"),
        F.count_if(~ids_ok).alias("missing_id"),
        F.count_if(date_ok & ids_ok & ~FD.has_values()).alias("missing_value"),
        F.count_if(FD.is_valid() & (F.col("date") <= F.lit(m))).alias("late"))
    out = per_file.join(dups, "file_name", "left")
    return out.select("file_name", "lines", "bad_date", "missing_id", "missing_value",
                      F.coalesce(F.col("duplicate_lines"), F.lit(0)).cast("bigint").alias("duplicate_lines"), "late")


_VALUES_NOT_NULL_SQL = " AND ".join(f"{c} IS NOT NULL" for c in S.REQUIRED_VALUE_COLUMNS)
_FEED_VALUE_COLS_SQL = ", ".join(["date_text"] + [c for c in S.ORIGIN_COLUMNS if c != "date"])

VALIDATE_FEED_FILE_SQL = f"""
WITH p AS (SELECT *, {_PARSE_SQL} AS date FROM landed_feed),
m AS (SELECT MAX(date) AS m FROM origin_daily),
d AS (SELECT file_name, SUM(n - 1) AS duplicate_lines FROM
      (SELECT file_name, {_FEED_VALUE_COLS_SQL}, COUNT(*) AS n FROM landed_feed GROUP BY ALL) GROUP BY 1)
SELECT file_name, COUNT(*) AS lines,
  COUNT(*) FILTER (WHERE date IS NULL) AS bad_date,
  COUNT(*) FILTER (WHERE store_id IS NULL OR product_id IS NULL) AS missing_id,
  COUNT(*) FILTER (WHERE date IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL
                   AND NOT ({_VALUES_NOT_NULL_SQL})) AS missing_value,
  CAST(COALESCE(ANY_VALUE(d.duplicate_lines), 0) AS BIGINT) AS duplicate_lines,
  COUNT(*) FILTER (WHERE date IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL
                   AND {_VALUES_NOT_NULL_SQL} AND date <= (SELECT m FROM m)) AS late
FROM p LEFT JOIN d USING (file_name) GROUP BY file_name
"""


def late_feed_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed lines the high-water mark rejects, beside the panel value they would have replaced."""
    feed, _, panel = _inputs(spark, base_dir)
    m = max_date(panel)
    late = FD.parse_lines(feed).where(F.col("date").isNotNull() & FD.has_ids() & (F.col("date") <= F.lit(m)))
    late = late.select("file_name", "line_no", "date", "store_id", "product_id", "sold_qty")
    lo = scalar(late.agg(F.min("date")))
    # Only panel dates the late lines can hit are scanned (pushed down to the Parquet reader).
    hist = panel.select(*S.KEY, F.col("sold_qty").alias("panel_sold_qty"))
    if lo is not None:
        hist = hist.where(F.col("date") >= F.lit(lo))
    return late.join(hist, S.KEY, "left").select("file_name", "line_no", "date", "store_id", "product_id",
                                                 "sold_qty", "panel_sold_qty")


LATE_FEED_ROWS_SQL = f"""
WITH p AS (SELECT *, {_PARSE_SQL} AS date FROM landed_feed)
SELECT p.file_name, p.line_no, p.date, p.store_id, p.product_id, p.sold_qty, o.sold_qty AS panel_sold_qty
FROM p LEFT JOIN origin_daily o USING (date, store_id, product_id)
WHERE p.date IS NOT NULL AND p.store_id IS NOT NULL AND p.product_id IS NOT NULL
  AND p.date <= (SELECT MAX(date) FROM origin_daily)
"""


def pair_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs in the new files against pairs known from history: new, known, common, unknown."""
    feed, _, panel = _inputs(spark, base_dir)
    m = max_date(panel)
    new = FD.parse_lines(feed).where(FD.has_ids() & (F.col("date") > F.lit(m))) \
        .select(*S.PAIR, F.lit(True).alias("n"), F.lit(False).alias("h"))
    hist = panel.select(*S.PAIR, F.lit(False).alias("n"), F.lit(True).alias("h"))
    flags = new.unionByName(hist).groupBy(*S.PAIR).agg(F.max("n").alias("n"), F.max("h").alias("h"))
    return flags.agg(F.count_if("n").alias("new_pairs"), F.count_if("h").alias("history_pairs"),
                     F.count_if(F.col("n") & F.col("h")).alias("common_pairs"),
                     F.count_if(F.col("n") & ~F.col("h")).alias("unknown_pairs"))


PAIR_COVERAGE_SQL = f"""
WITH n AS (SELECT DISTINCT store_id, product_id FROM landed_feed
           WHERE store_id IS NOT NULL AND product_id IS NOT NULL
             AND {_PARSE_SQL} > (SELECT MAX(date) FROM origin_daily)),
h AS (SELECT DISTINCT store_id, product_id FROM origin_daily)
SELECT (SELECT COUNT(*) FROM n) AS new_pairs, (SELECT COUNT(*) FROM h) AS history_pairs,
       (SELECT COUNT(*) FROM n SEMI JOIN h USING (store_id, product_id)) AS common_pairs,
       (SELECT COUNT(*) FROM n ANTI JOIN h USING (store_id, product_id)) AS unknown_pairs
"""

_WINNERS_SQL = f"""
p AS (SELECT l.*, {_PARSE_SQL} AS date, f.modified_at FROM landed_feed l LEFT JOIN feed_files f USING (file_name)),
v AS (SELECT * FROM p WHERE date IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL AND {_VALUES_NOT_NULL_SQL}),
w AS (SELECT * FROM v QUALIFY ROW_NUMBER() OVER (PARTITION BY date, store_id, product_id
                                                 ORDER BY modified_at DESC, file_name DESC, line_no DESC) = 1)"""

_ORIGIN_COLS_SQL = ", ".join(S.ORIGIN_COLUMNS)


def new_feed_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows a load of all landed files would add: valid, dated after the panel, one winner per key."""
    feed, files, panel = _inputs(spark, base_dir)
    return FD.new_rows(feed, files, max_date(panel)).select(*S.ORIGIN_COLUMNS)


def ingest_sales_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load all landed sales files: parse, quarantine, drop late rows, one winner per key, append to history.

    The added rows are appended to a history layer in the shared work folder and returned, read
    back from the layer; quarantined lines go to a quarantine table beside it with their reason.
    """
    rows = new_feed_rows(spark, base_dir)
    out = new_work_dir(spark, "origin_daily")
    _write_quarantine(read_table(spark, base_dir, "landed_feed"), out + "_quarantine")
    L.append_layer(rows, out)
    return L.read_layer(spark, out, S.ORIGIN_SCHEMA)


def held_back_lines(feed: DataFrame) -> DataFrame:
    """The lines that a load holds back, with the reason: bad date, missing id or missing value."""
    reason = (F.when(F.col("date").isNull(), F.lit("bad_date"))
              .when(~FD.has_ids(), F.lit("missing_id")).otherwise(F.lit("missing_value")))
    return FD.quarantined_lines(feed).withColumn("reason", reason)


def _write_quarantine(feed: DataFrame, path: str) -> None:
    """Keep the lines held back by the load for review."""
    held_back_lines(feed).write.mode("append").parquet(path)


INGEST_SALES_FILE_SQL = f"""
WITH {_WINNERS_SQL}
SELECT {_ORIGIN_COLS_SQL} FROM w WHERE date > (SELECT MAX(date) FROM origin_daily)
"""


def force_load_origin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forced load: every valid landed winner upserted by key, replacing stored rows, with no late cut.

    The history table of the run is a layer in the shared work folder seeded with the stored
    panel rows of the dates the load touches; the upsert rewrites only those date partitions.
    The rows whose key is among the winners are returned.
    """
    feed, files, panel = _inputs(spark, base_dir)
    winners = FD.new_rows(feed, files, None).select(*S.ORIGIN_COLUMNS).checkpoint(eager=True)
    out = new_work_dir(spark, "origin_daily")
    _write_quarantine(feed, out + "_quarantine")
    touched = winners.select("date").distinct()
    L.append_layer(panel.join(touched, "date", "left_semi"), out)
    L.upsert_layer(spark, winners, out, S.ORIGIN_SCHEMA)
    return L.read_layer(spark, out, S.ORIGIN_SCHEMA).join(winners.select(*S.KEY), S.KEY, "left_semi")


FORCE_LOAD_ORIGIN_SQL = f"""
WITH {_WINNERS_SQL}
SELECT {_ORIGIN_COLS_SQL} FROM w
"""


def history_new_union(spark: SparkSession, base_dir: str, n_dates: int = 30) -> DataFrame:
    """The 30 most recent history dates before the first new date, stacked with the new rows (is_new)."""
    feed, files, panel = _inputs(spark, base_dir)
    new = FD.new_rows(feed, files, max_date(panel)).select(*S.ORIGIN_COLUMNS)
    return stack_history_and_new(panel, new, n_dates)


def stack_history_and_new(history: DataFrame, new: DataFrame, n_dates: int = 30) -> DataFrame:
    """History rows of the last n dates present strictly before the first new date, plus the new rows."""
    first_new = scalar(new.agg(F.min("date")))
    hist = history if first_new is None else history.where(F.col("date") < F.lit(first_new))
    lo = scalar(hist.select("date").distinct().orderBy(F.desc("date")).limit(n_dates).agg(F.min("date")))
    hist = hist.where(F.col("date") >= F.lit(lo)) if lo is not None else hist
    cols = [c for c in new.columns if c in hist.columns]
    return hist.select(*cols).withColumn("is_new", F.lit(False)).unionByName(
        new.select(*cols).withColumn("is_new", F.lit(True)))


HISTORY_NEW_UNION_SQL = f"""
WITH {_WINNERS_SQL},
n AS (SELECT {_ORIGIN_COLS_SQL} FROM w WHERE date > (SELECT MAX(date) FROM origin_daily)),
h AS (SELECT * FROM origin_daily WHERE date < (SELECT MIN(date) FROM n)),
lo AS (SELECT MIN(date) AS lo FROM (SELECT DISTINCT date FROM h ORDER BY date DESC LIMIT 30))
SELECT {_ORIGIN_COLS_SQL}, false AS is_new FROM h WHERE date >= (SELECT lo FROM lo)
UNION ALL SELECT *, true AS is_new FROM n
"""


def unseen_category_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """New rows dropped for a categorical value never seen in history, counted column by column."""
    feed, files, panel = _inputs(spark, base_dir)
    new = FD.new_rows(feed, files, max_date(panel)).select(*S.ORIGIN_COLUMNS)
    from shelfcast.operators.features import unseen_value_drops
    return unseen_value_drops(panel, new)


UNSEEN_CATEGORY_FILTER_SQL = f"""
WITH {_WINNERS_SQL},
n AS (SELECT store_id, product_id, category, COALESCE(consumer_group, 'Не определена') AS consumer_group,
             COALESCE(inn, 'Не определено') AS inn FROM w WHERE date > (SELECT MAX(date) FROM origin_daily)),
k AS (SELECT n.*,
        store_id IN (SELECT store_id FROM origin_daily) AS k1,
        product_id IN (SELECT product_id FROM origin_daily) AS k2,
        category IS NOT NULL AND category IN (SELECT category FROM origin_daily WHERE category IS NOT NULL) AS k3,
        consumer_group IN (SELECT COALESCE(consumer_group, 'Не определена') FROM origin_daily) AS k4,
        inn IN (SELECT COALESCE(inn, 'Не определено') FROM origin_daily) AS k5 FROM n),
c AS (SELECT COUNT(*) FILTER (WHERE NOT k1) AS d1, COUNT(*) FILTER (WHERE k1 AND NOT k2) AS d2,
             COUNT(*) FILTER (WHERE k1 AND k2 AND NOT k3) AS d3, COUNT(*) FILTER (WHERE k1 AND k2 AND k3 AND NOT k4) AS d4,
             COUNT(*) FILTER (WHERE k1 AND k2 AND k3 AND k4 AND NOT k5) AS d5, COUNT(*) AS n FROM k)
SELECT * FROM (
  SELECT 'store_id' AS column_name, d1 AS dropped, n - d1 AS kept_after FROM c
  UNION ALL SELECT 'product_id', d2, n - d1 - d2 FROM c
  UNION ALL SELECT 'category', d3, n - d1 - d2 - d3 FROM c
  UNION ALL SELECT 'consumer_group', d4, n - d1 - d2 - d3 - d4 FROM c
  UNION ALL SELECT 'inn', d5, n - d1 - d2 - d3 - d4 - d5 FROM c)
"""


def resume_interrupted_ingest(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                              stop_after_commits: int | None = None) -> DataFrame:
    """Restartable load of the landed files; see resumable_ingest."""
    feed, files, panel = _inputs(spark, base_dir)
    work_dir = work_dir or new_work_dir(spark, "resumable_ingest")
    return resumable_ingest(spark, feed, files, panel, work_dir, stop_after_commits=stop_after_commits)


def _read_json(spark: SparkSession, path: str):
    if not L.layer_exists(spark, path):
        return None
    text = "\n".join(r.value for r in spark.read.text(path).collect())
    return json.loads(text) if text else None


def _write_json(spark: SparkSession, path: str, obj) -> None:
    spark.createDataFrame([(json.dumps(obj),)], "value string").coalesce(1).write.mode("overwrite").text(path)


def _committed(spark: SparkSession, path: str) -> set[str]:
    return {r.value for r in spark.read.text(path).collect()} if L.layer_exists(spark, path) else set()


def resumable_ingest(spark: SparkSession, feed: DataFrame, files: DataFrame, panel: DataFrame, work_dir: str,
                     files_per_commit: int = 8, stop_after_commits: int | None = None) -> DataFrame:
    """Load landed files so that a stop after any committed write plus a restart equals one full load.

    work_dir holds a manifest with the cut-off taken before the first attempt, a progress log
    with one line per committed source file, and the added rows partitioned by source file.
    Files are committed in groups: one write with dynamic partition overwrite of the group's
    file partitions, then the group's progress lines. A restart recomputes the same winners
    with the saved cut-off, skips committed files and overwrites any half-written partition,
    so no row is written twice; a finished load run again writes nothing. Only rows of
    committed files are returned. stop_after_commits simulates a stop after that many commits.
    """
    manifest_path = f"{work_dir}/_manifest"
    manifest = _read_json(spark, manifest_path)
    if manifest is None:
        m = max_date(panel)
        manifest = {"cutoff": m.isoformat() if m else None}
        _write_json(spark, manifest_path, manifest)
    cutoff = dt.date.fromisoformat(manifest["cutoff"]) if manifest["cutoff"] else None
    data_path, done_path = f"{work_dir}/rows", f"{work_dir}/_committed"
    committed = _committed(spark, done_path)
    winners = FD.new_rows(feed, files, cutoff)
    pending = [r.source_file for r in winners.select("source_file").distinct().orderBy("source_file").collect()
               if r.source_file not in committed]
    if pending:
        winners = winners.where(F.col("source_file").isin(pending)).checkpoint(eager=True)
    groups = [pending[i:i + files_per_commit] for i in range(0, len(pending), files_per_commit)]
    for n, group in enumerate(groups):
        if stop_after_commits is not None and n >= stop_after_commits:
            break
        (winners.where(F.col("source_file").isin(group))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source_file")
         .parquet(data_path))
        spark.createDataFrame([(f,) for f in group], "value string").coalesce(1).write.mode("append").text(done_path)
    schema = S.ORIGIN_SCHEMA
    done = _committed(spark, done_path)
    if not L.layer_exists(spark, data_path) or not done:
        return spark.createDataFrame([], schema)
    rows = spark.read.parquet(data_path).where(F.col("source_file").isin(sorted(done)))
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
