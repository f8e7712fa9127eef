import os

import pyarrow.parquet as pq
import pytest
from shelfcast.plans import weather as WP
from shelfcast.streaming import loads as ST
from tests.sqlcheck import assert_same


def _split(src, dst, parts, order):
    """Land a table as several files, newest rows first, so batches arrive out of order."""
    table = pq.read_table(src).sort_by([(order, "descending")])
    os.makedirs(dst)
    n = len(table)
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        pq.write_table(chunk, os.path.join(dst, f"part-{i:03d}.parquet"))


def test_weather_stream_out_of_order(spark, mid_dir, tmp_path):
    landing = str(tmp_path / "landing")
    _split(os.path.join(mid_dir, "weather_payloads.parquet"), landing, 7, "fetched_at")
    out = ST.stream_weather_payloads(spark, landing, str(tmp_path / "t"), str(tmp_path / "c"), files_per_batch=1)
    assert_same(out, mid_dir, WP.INGEST_WEATHER_PAYLOADS_SQL)


def test_stream_landed_csv_files(spark, tmp_path):
    import datetime as dt
    from shelfcast import schema as S
    landing = tmp_path / "inbox"
    landing.mkdir()
    header = "date_text,store_id,product_id,price,is_promo,is_day_off,category,consumer_group,inn,sold_qty,stock_qty," \
             "received_qty,ordered_qty,receipt_count,net_sold_qty,net_stock_qty,net_received_qty,net_receipt_count"

    def land(name, lines, mtime):
        # made-up sales files for the test
        path = landing / name
        path.write_text("\n".join([header] + lines) + "\n", encoding="utf-8")
        os.utime(path, (mtime, mtime))

    line = "{d},ST1,{p},2.0,false,false,A,g,x,{s},1,0,0,1,{s},1,0,1"
    land("day1.csv", [line.format(d="2026-01-01", p="P1", s=1), line.format(d="31.12.2025", p="P1", s=9),
                      line.format(d="2026-01-01", p="P2", s=2)], 1_767_300_000)
    land("day1_retry.csv", [line.format(d="2026-01-01", p="P2", s=3)], 1_767_300_100)
    land("notes.CSV", [line.format(d="2026-01-01", p="P9", s=7)], 1_767_300_200)
    panel = spark.createDataFrame([(dt.date(2025, 12, 31), "ST1", "P1", 1.0, False, False, "A", "g", "x")
                                   + (1,) * 9], S.ORIGIN_SCHEMA)
    table, ckpt = str(tmp_path / "origin_added"), str(tmp_path / "ckpt")
    # both first-day files arrive in one batch: the later file wins the repeated key, the late line is dropped
    out = ST.stream_landed_csv(spark, str(landing), panel, table, ckpt)
    got = sorted((r.date.isoformat(), r.product_id, r.sold_qty) for r in out.collect())
    assert got == [("2026-01-01", "P1", 1), ("2026-01-01", "P2", 3)]
    land("day2.csv", [line.format(d="2026-01-01", p="P1", s=5), line.format(d="2026-01-02", p="P1", s=4)], 1_767_390_000)
    # a later batch: its line for an already loaded day is behind the high-water mark
    out = ST.stream_landed_csv(spark, str(landing), panel, table, ckpt, files_per_batch=1)
    got = sorted((r.date.isoformat(), r.product_id, r.sold_qty) for r in out.collect())
    assert got == [("2026-01-01", "P1", 1), ("2026-01-01", "P2", 3), ("2026-01-02", "P1", 4)]


def test_landed_files_are_merged_at_once(spark, small_dir, tmp_path, monkeypatch):
    """Each merge rewrites the months it touches, so one for every file would write the layer as often as there are files."""
    landing, merges, real = str(tmp_path / "landing"), [], ST.L.upsert_layer
    spark.read.parquet(f"{small_dir}/forecast_log.parquet").repartition(4).write.parquet(landing)
    monkeypatch.setattr(ST.L, "upsert_layer", lambda *a, **k: merges.append(a) or real(*a, **k))
    assert ST.stream_forecast_upsert(spark, landing, str(tmp_path / "t"), str(tmp_path / "c")).count() > 0
    assert len(merges) == 1
