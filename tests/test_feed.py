import pytest

from shelfcast.plans import feed as P
from tests.sqlcheck import assert_same

CASES = [
    (P.parse_feed_dates, P.PARSE_FEED_DATES_SQL),
    (P.list_source_files, P.LIST_SOURCE_FILES_SQL),
    (P.validate_feed_file, P.VALIDATE_FEED_FILE_SQL),
    (P.late_feed_rows, P.LATE_FEED_ROWS_SQL),
    (P.pair_coverage, P.PAIR_COVERAGE_SQL),
    (P.ingest_sales_file, P.INGEST_SALES_FILE_SQL),
    (P.force_load_origin, P.FORCE_LOAD_ORIGIN_SQL),
    (P.history_new_union, P.HISTORY_NEW_UNION_SQL),
    (P.unseen_category_filter, P.UNSEEN_CATEGORY_FILTER_SQL),
    (P.resume_interrupted_ingest, P.INGEST_SALES_FILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, mid_dir, job, sql):
    assert_same(job(spark, mid_dir), mid_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, job, sql):
    from tests.conftest import data_root
    odd = data_root() + "/odd"
    assert_same(job(spark, odd), odd, sql)


def test_resume_after_stop_equals_one_load(spark, mid_dir, tmp_path):
    work = str(tmp_path / "ingest")
    partial = P.resume_interrupted_ingest(spark, mid_dir, work_dir=work, stop_after_commits=1)
    assert partial.count() > 0
    # a write cut off before its commit: rows of a file that is not in the progress log
    from pyspark.sql import functions as F
    from shelfcast.sources.feed import new_rows
    from shelfcast.sources.tables import read_table
    landed = new_rows(read_table(spark, mid_dir, "landed_feed"), read_table(spark, mid_dir, "feed_files"), None)
    names = sorted(r.source_file for r in landed.select("source_file").distinct().collect())
    (landed.where(F.col("source_file") == names[-1]).limit(5).write.mode("append")
     .partitionBy("source_file").parquet(work + "/rows"))
    assert partial.count() == P.resume_interrupted_ingest(spark, mid_dir, work_dir=work, stop_after_commits=0).count()
    done = P.resume_interrupted_ingest(spark, mid_dir, work_dir=work)
    assert_same(done, mid_dir, P.INGEST_SALES_FILE_SQL)
    again = P.resume_interrupted_ingest(spark, mid_dir, work_dir=work)
    assert sorted(again.collect()) == sorted(done.collect())


def test_missing_required_column_fails():
    from shelfcast.sources.feed import MissingColumnsError, check_feed_columns
    with pytest.raises(MissingColumnsError):
        check_feed_columns(["date_text", "store_id", "price"], "broken.csv")


def test_read_landed_csv_numbers_lines(spark, tmp_path):
    from shelfcast.sources.feed import read_landed_csv, valid_lines
    # made-up landed file for the test: one ISO line, one dotted line, one junk date
    header = "date_text,store_id,product_id,price,is_promo,is_day_off,category,consumer_group,inn,sold_qty,stock_qty," \
             "received_qty,ordered_qty,receipt_count,net_sold_qty,net_stock_qty,net_received_qty,net_receipt_count"
    body = ["2026-01-02,ST1,00000001,10.5,false,true,A,,x,1,2,0,0,1,3,4,0,2",
            "03.01.2026,ST1,00000001,10.5,false,false,A,g,x,2,2,0,0,1,3,4,0,2",
            "32.01.2026,ST1,00000001,10.5,false,false,A,g,x,2,2,0,0,1,3,4,0,2"]
    path = tmp_path / "sales_x.csv"
    path.write_text("\n".join([header] + body) + "\n", encoding="utf-8")
    df = read_landed_csv(spark, str(path))
    rows = sorted(df.select("file_name", "line_no", "date_text").collect())
    assert [(r.file_name, r.line_no, r.date_text) for r in rows] == [
        ("sales_x.csv", 1, "2026-01-02"), ("sales_x.csv", 2, "03.01.2026"), ("sales_x.csv", 3, "32.01.2026")]
    assert valid_lines(df).count() == 2


def test_layer_write_modes(spark, tmp_path):
    import datetime as dt
    from shelfcast import schema as S
    from shelfcast.sources.layers import create_layer, prepare_for_layer, read_layer, write_layer
    # made-up panel rows for the test
    base = [(dt.date(2026, 1, d), "ST1", "P1", 1.0, False, False, "c", "g", "i") + (1,) * 9 for d in (1, 2)]
    df = spark.createDataFrame(base, S.ORIGIN_SCHEMA)
    root = str(tmp_path / "layers")
    create_layer(spark, root + "/origin", S.ORIGIN_SCHEMA)
    assert read_layer(spark, root + "/origin", S.ORIGIN_SCHEMA).count() == 0
    write_layer(spark, df, root, "origin")
    # a date equal to the layer maximum is dropped by the incremental load and replaced by the forced one
    again = spark.createDataFrame([(dt.date(2026, 1, 2), "ST1", "P1", 9.0, False, False, "c", "g", "i") + (5,) * 9,
                                   (dt.date(2026, 1, 3), "ST1", "P1", 2.0, False, False, "c", "g", "i") + (2,) * 9],
                                  S.ORIGIN_SCHEMA)
    write_layer(spark, again, root, "origin")
    rows = sorted(read_layer(spark, root + "/origin", S.ORIGIN_SCHEMA).collect())
    assert [(r.date.day, r.sold_qty) for r in rows] == [(1, 1), (2, 1), (3, 2)]
    write_layer(spark, again, root, "origin", mode="force")
    rows = sorted(read_layer(spark, root + "/origin", S.ORIGIN_SCHEMA).collect())
    assert [(r.date.day, r.sold_qty) for r in rows] == [(1, 1), (2, 5), (3, 2)]
    with pytest.raises(ValueError):
        prepare_for_layer(df.drop("price"), S.ORIGIN_SCHEMA)
    enriched_like = prepare_for_layer(df.selectExpr("*", "0 AS dow", "1 AS dom", "1 AS month", "2026 AS year",
                                                    "'x' AS season_class", "false AS in_season"), S.ENRICHED_SCHEMA)
    assert enriched_like.first().temp_c == 0.0


def test_read_landed_csv_numbers_lines_across_splits(spark, tmp_path):
    from shelfcast.sources.feed import read_landed_csv
    # made-up landed files for the test; sold_qty carries the expected line number
    header = "date_text,store_id,product_id,price,is_promo,is_day_off,category,consumer_group,inn,sold_qty,stock_qty," \
             "received_qty,ordered_qty,receipt_count,net_sold_qty,net_stock_qty,net_received_qty,net_receipt_count"
    for name, n in [("big.csv", 700), ("small.csv", 3)]:
        body = [f"2026-01-02,ST1,{i:08d},1.0,false,false,A,g,x,{i},0,0,0,0,0,0,0,0" for i in range(1, n + 1)]
        (tmp_path / name).write_text("\n".join([header] + body) + "\n", encoding="utf-8")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_landed_csv(spark, [str(tmp_path / "big.csv"), str(tmp_path / "small.csv")])
        rows = df.select("file_name", "line_no", "sold_qty").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(rows) == 703
    assert all(r.line_no == r.sold_qty for r in rows)


def test_read_landed_csv_by_header_name(spark, tmp_path):
    from shelfcast.sources.feed import MissingColumnsError, read_landed_csv, valid_lines
    # made-up file for the test: original-language headers in another order, a malformed number, no inn column
    lines = ["Товар,Магазин,Дата,Продано,Цена,Акция,Выходной,Остаток,Поступило,Заказ,КоличествоЧеков,"
             "ПроданоСеть,ОстатокСеть,ПоступилоСеть,КоличествоЧековСеть",
             "00000001,ST1,2026-01-02,4,9.5,false,true,3,0,0,2,8,6,0,4",
             "00000002,ST1,2026-01-02,x,9.5,false,true,3,0,0,2,8,6,0,4"]
    path = tmp_path / "ru.csv"
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    rows = sorted(read_landed_csv(spark, str(path)).collect(), key=lambda r: r.line_no)
    assert [(r.line_no, r.product_id, r.store_id, r.date_text, r.sold_qty, r.price, r.inn) for r in rows] == [
        (1, "00000001", "ST1", "2026-01-02", 4, 9.5, None), (2, "00000002", "ST1", "2026-01-02", None, 9.5, None)]
    assert valid_lines(read_landed_csv(spark, str(path))).count() == 1
    bad = tmp_path / "bad.csv"
    bad.write_text("Магазин,Продано\nST1,1\n", encoding="utf-8")
    with pytest.raises(MissingColumnsError):
        read_landed_csv(spark, str(bad))


def test_ingest_quarantines_lines_with_reasons(spark, mid_dir, monkeypatch):
    import duckdb
    made = []
    real = P.new_work_dir

    def spy(s, job):
        path = real(s, job)
        made.append(path)
        return path
    monkeypatch.setattr(P, "new_work_dir", spy)
    P.ingest_sales_file(spark, mid_dir).count()
    q = spark.read.parquet(made[0] + "_quarantine")
    reasons = {r.reason: r["count"] for r in q.groupBy("reason").count().collect()}
    want = duckdb.sql(f"""SELECT COUNT(*) FROM ({P.PARSE_FEED_DATES_SQL.replace('FROM landed_feed',
        f"FROM '{mid_dir}/landed_feed.parquet'")}) WHERE date IS NULL""").fetchall()[0][0]
    assert reasons.get("bad_date", 0) == want
    assert sum(reasons.values()) >= want


def test_read_landed_csv_with_two_column_orders(spark, tmp_path):
    from shelfcast.sources.feed import MissingColumnsError, read_landed_csv
    # made-up sales files for the test
    (tmp_path / "a.csv").write_text("date_text,store_id,product_id,sold_qty\n2026-01-01,S1,P1,3\n")
    (tmp_path / "b.csv").write_text("sold_qty,product_id,store_id,date_text\n4,P2,S2,2026-01-02\n5,P3,S2,2026-01-02\n")
    rows = sorted((r.file_name, r.line_no, r.date_text, r.store_id, r.product_id, r.sold_qty) for r in read_landed_csv(spark, str(tmp_path)).collect())
    assert rows == [("a.csv", 1, "2026-01-01", "S1", "P1", 3), ("b.csv", 1, "2026-01-02", "S2", "P2", 4), ("b.csv", 2, "2026-01-02", "S2", "P3", 5)]
    (tmp_path / "c.csv").write_text("store_id,product_id,sold_qty\nS1,P1,3\n")
    with pytest.raises(MissingColumnsError):
        read_landed_csv(spark, str(tmp_path))
