import os

from shelfcast.sources.feed import list_landing_folder
from shelfcast.sources.tables import fetch_table, rename_source_columns


def test_list_landing_folder_keeps_lower_case_csv_in_the_folder_only(spark, tmp_path):
    inbox = tmp_path / "inbox"
    (inbox / "archive").mkdir(parents=True)
    for name in ["a.csv", "b.CSV", "c.csv.bak", "d.xlsx", "e.txt"]:
        (inbox / name).write_text("date_text,store_id,product_id\n", encoding="utf-8")
    (inbox / "archive" / "old.csv").write_text("x\n", encoding="utf-8")
    rows = list_landing_folder(spark, str(inbox)).collect()
    assert [r.file_name for r in rows] == ["a.csv"]
    assert rows[0].size_bytes == os.path.getsize(inbox / "a.csv")


def test_fetch_table_projection_predicate_and_ordered_limit(spark, small_dir):
    rows = fetch_table(spark, small_dir, "origin_daily", columns=["date", "store_id", "sold_qty"],
                       where="sold_qty > 0", limit=5, order_by=["date", "store_id"]).collect()
    assert len(rows) == 5 and all(r.sold_qty > 0 for r in rows)
    assert [(r.date, r.store_id) for r in rows] == sorted((r.date, r.store_id) for r in rows)


def test_rename_source_columns(spark):
    # made-up header in the original naming for the test
    df = spark.createDataFrame([("2026-01-01", "ST1", "1", 3)], "`Дата` string, `Магазин` string, `Товар` string, `Продано` int")
    assert rename_source_columns(df).columns == ["date", "store_id", "product_id", "sold_qty"]


def test_size_for_input(spark):
    from shelfcast.session import size_for_input
    old = {k: spark.conf.get(k) for k in ["spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes",
                                           "spark.sql.adaptive.advisoryPartitionSizeInBytes"]}
    try:
        assert size_for_input(spark, 100 * (1 << 40)) == 409600
        assert size_for_input(spark, 1000) == spark.sparkContext.defaultParallelism
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def test_command_line_runs_a_job(spark, small_dir, tmp_path):
    from shelfcast.__main__ import find_job, main
    assert find_job("pair_sales_totals").__name__ == "pair_sales_totals"
    out = str(tmp_path / "totals")
    assert main(["pair_sales_totals", small_dir, out]) == 0
    assert spark.read.parquet(out).count() == find_job("pair_sales_totals")(spark, small_dir).count()


def test_large_panel_is_dealt_into_parts_of_one_size(spark, small_dir):
    from shelfcast.sources.tables import read_panel, read_table
    panel = read_table(spark, small_dir, "origin_daily")
    dealt = read_panel(spark, small_dir, part_rows=panel.count() // 20)
    assert dealt.rdd.getNumPartitions() >= 20
    assert dealt.exceptAll(panel).count() == panel.exceptAll(dealt).count() == 0
