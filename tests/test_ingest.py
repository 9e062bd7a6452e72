"""Tests; every flight row and raw line written inline here is made up for the tests."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from aerolag.plans import ingest
from aerolag.sinks import flight_table
from aerolag.sources import archives, months, raw_csv
from aerolag.sources.tables import read_flights
from tests.helpers import assert_matches_sql, norm_rows

# Made-up raw monthly files for the test; the second reorders the columns and
# repeats Origin.  The bad-line cases below corrupt them on purpose.
RAW_2008_1 = [
    '"Year","FlightDate","UniqueCarrier","FlightNum","Origin","OriginCityName","Dest","CRSDepTime",'
    '"DepDelay","ArrDelay","Cancelled",',
    '2008,2008-01-03,"AA","0101","ORD","Chicago, IL","DFW","0905",-3.00,12.00,0.00,',
    '2008,2008-01-03,"UA","202","ORD","Chicago, IL","DEN","1200",,,1.00,',
    '2008,2008-01-04,"AA","303","DFW","Dallas, TX","LAX","2400",7.00,,0.00,',
    '2008,2008-01-04,"DL","404","ATL","","ORD","1330",0.00,-8.00,2.00,',
]
RAW_2008_2 = [
    '"Cancelled","Dest","Origin","ArrDelay","DepDelay","CRSDepTime","FlightNum","UniqueCarrier",'
    '"FlightDate","Origin",',
    '0.00,"SEA","DEN",4.00,1.00,"0600","505","UA",2008-02-29,"ZZZ",',
]
EXPECTED_CLEAN = [
    ("0101", "AA", "ORD", "DFW", dt.date(2008, 1, 3), 905, -3.0, 12.0, False),
    ("202", "UA", "ORD", "DEN", dt.date(2008, 1, 3), 1200, None, None, True),
    ("303", "AA", "DFW", "LAX", dt.date(2008, 1, 4), 2400, 7.0, None, False),
    ("404", "DL", "ATL", "ORD", dt.date(2008, 1, 4), 1330, 0.0, -8.0, False),
    ("505", "UA", "DEN", "SEA", dt.date(2008, 2, 29), 600, 1.0, 4.0, False),
]
P1 = "landing/ontime/d0/2008/On_Time_On_Time_Performance_2008_1.csv"
P2 = "landing/ontime/d0/2008/On_Time_On_Time_Performance_2008_2.csv"


def raw_df(spark, files: dict[str, list[str]]):
    rows = [(p, i + 1, line) for p, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_path string, line_no int, line string")


def test_clean_binds_columns_by_each_files_header(spark):
    df = raw_csv.clean_raw_lines(raw_df(spark, {P1: RAW_2008_1, P2: RAW_2008_2}))
    got = sorted(tuple(r)[2:] for r in df.collect())
    assert got == sorted(EXPECTED_CLEAN)
    keys = sorted((r.source_file, r.source_line) for r in df.collect())
    assert keys[0] == (P1, 2) and keys[-1] == (P2, 2)


@pytest.mark.parametrize("edit,reason", [
    (lambda ls: ls[:1] + [ls[1][:-1]] + ls[2:], "no_trailing_comma"),
    (lambda ls: ls[:1] + [ls[1] + "x,"] + ls[2:], "width"),
    (lambda ls: ls[:1] + [ls[1].replace(",0.00,", ",,")] + ls[2:], "empty_cancelled"),
    (lambda ls: ls[:1] + [ls[1].replace("-3.00", "NA")] + ls[2:], "bad_value"),
])
def test_bad_lines_are_quarantined_with_the_first_failing_check(spark, edit, reason):
    raw = raw_df(spark, {P1: edit(list(RAW_2008_1))})
    bad = raw_csv.quarantine_bad_raw_rows(raw).collect()
    assert [(r.line_no, r.reason) for r in bad] == [(2, reason)]
    assert raw_csv.clean_raw_lines(raw).count() == 3


def test_missing_column_and_unquoted_header(spark):
    no_dest = [RAW_2008_1[0].replace('"Dest",', '"Dst",')] + RAW_2008_1[1:]
    unquoted = [RAW_2008_1[0].replace('"', "")] + RAW_2008_1[1:]
    raw = raw_df(spark, {P1: no_dest, P2.replace("_2.csv", "_3.csv"): unquoted})
    report = {r.file_path: r for r in raw_csv.monthly_row_counts(raw).collect()}
    assert report[P1].header_ok is False and report[P1].clean_rows == 0
    assert report[P2.replace("_2.csv", "_3.csv")].clean_rows == 4
    layouts = raw_csv.schema_drift_report(raw).collect()
    assert sorted(tuple(r.missing_required) for r in layouts) == [(), ("Dest",)]


def test_month_selection_edges(spark):
    paths = [f"x/On_Time_On_Time_Performance_{y}_{m}.zip" for y, m in
             [(2002, 4), (2008, 10), (1987, 12), (2002, 5), (2008, 11), (1993, 9)]]
    paths.append("x/On_Time_On_Time_Performance_2008_03.zip")
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    got = {"_".join(r.path.rsplit("_", 2)[-2:]): (r.year, r.month, r.selected) for r in months.select_months(df).collect()}
    assert got["2002_4.zip"] == (2002, 4, True) and got["2008_10.zip"] == (2008, 10, True)
    assert not got["1987_12.zip"][2] and not got["2002_5.zip"][2] and not got["2008_11.zip"][2]
    assert got["2008_03.zip"] == (None, None, False)
    assert months.expected_months(spark).count() == 240


def _zip_bytes(members: dict[str, str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, text in members.items():
            zf.writestr(name, text)
    return buf.getvalue()


def test_archives_expand_clean_and_report(spark):
    good = _zip_bytes({"On_Time_On_Time_Performance_2008_1.csv": "\r\n".join(RAW_2008_1) + "\r\n",
                       "readme.html": "<html></html>"})
    padded = _zip_bytes({"On_Time_On_Time_Performance_2008_02.csv": "\r\n".join(RAW_2008_2)})
    rows = [("a/On_Time_On_Time_Performance_2008_1.zip", dt.datetime(2009, 1, 1), len(good), good),
            ("a/On_Time_On_Time_Performance_2008_2.zip", dt.datetime(2009, 1, 1), len(padded), padded),
            ("a/On_Time_On_Time_Performance_2008_3.zip", dt.datetime(2009, 1, 1), 10, good[:10])]
    df = spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")
    inv = {r.path[-10:]: (r.status, r.csv_lines) for r in archives.archive_inventory(df).collect()}
    assert inv == {"2008_1.zip": ("ok", 5), "2008_2.zip": ("no_month_csv", None),
                   "2008_3.zip": ("unreadable", None)}
    lines = archives.expand_archives(df).collect()
    assert [r.line for r in sorted(lines, key=lambda r: r.line_no)] == RAW_2008_1
    clean = ingest.clean_archive_lines(df).collect()
    assert sorted(tuple(r)[2:] for r in clean) == sorted(EXPECTED_CLEAN[:4])


def _archives_df(spark, files):
    rows = [(path, when, len(data), data) for path, when, data in files]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")


def _month_zip(month: int, lines: list[str], **extra: str) -> bytes:
    return _zip_bytes({f"On_Time_On_Time_Performance_2008_{month}.csv": "\r\n".join(lines) + "\r\n", **extra})


def test_damaged_and_encrypted_archives_are_reported(spark, scratch):
    good = _month_zip(1, RAW_2008_1)
    head = good.index(b"PK\x01\x02")
    encrypted = bytearray(good)  # made up: the flag says encrypted, which needs a password
    encrypted[6] |= 1
    encrypted[head + 8] |= 1
    offset = bytearray(good)  # made up: the directory points before the start of the file
    offset[-6:-2] = (2 ** 31).to_bytes(4, "little")
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_LZMA) as zf:
        zf.writestr("On_Time_On_Time_Performance_2008_1.csv", "\n".join(RAW_2008_1 * 50))
    lzma_damage = bytearray(packed.getvalue())
    lzma_damage[120:160] = bytes(40)
    late = bytearray(_month_zip(1, RAW_2008_1[:1] + [f"{k}" * 60 for k in range(30_000)]))
    middle = len(late) // 2  # made up: broken only after many good lines
    late[middle:middle + 50] = bytes(50)
    cases = [encrypted, offset, lzma_damage, late, good[:10], b""]
    when = dt.datetime(2009, 1, 1)
    df = _archives_df(spark, [(f"d{k}/On_Time_On_Time_Performance_2008_1.zip", when, bytes(data))
                              for k, data in enumerate([good, *cases])])
    lines, inventory = archives.unpack_archives(df, f"{scratch}/unpacked")
    for report in (inventory, archives.archive_inventory(df)):
        assert {r.path[:2]: (r.status, r.csv_lines) for r in report.collect()} == {
            "d0": ("ok", 5), **{f"d{k}": ("unreadable", None) for k in range(1, 7)}}
    for found in (lines, archives.expand_archives(df)):
        assert sorted((r.line_no, r.line) for r in found.collect()) == list(enumerate(RAW_2008_1, start=1))
    report = ingest.clean_archives_to_table(spark, df, f"{scratch}/table", f"{scratch}/quarantine")
    assert report["archives"].count() == 7
    assert flight_table.read_flight_table(spark, f"{scratch}/table").count() == 4


def test_preview_counts_records_and_is_quiet_after_the_replacement(spark):
    # made-up rows: repeats, nulls, signed zeros, and a month that the delivery leaves alone
    schema = raw_csv.clean_raw_lines(raw_df(spark, {P1: RAW_2008_1})).drop("source_file", "source_line").schema
    a = ("1", "AA", "ORD", None, dt.date(2008, 1, 3), 905, 0.0, None, False)
    b = ("1", "AA", "ord", None, dt.date(2008, 1, 3), 905, 0.0, None, False)
    undated = ("2", None, None, None, None, None, None, None, True)
    march = ("3", "AA", "ORD", "DFW", dt.date(2008, 3, 1), 1, 1.0, 1.0, False)
    table = spark.createDataFrame([a, a, a, b, undated, march], schema)
    delivery = spark.createDataFrame([a[:6] + (-0.0,) + a[7:], a, undated, undated, b[:1] + ("ZZ",) + b[2:]], schema)
    preview = flight_table.month_replacement_preview(table, delivery)
    assert sorted(map(tuple, preview.collect()), key=str) == [(2008, 1, 4, 3, 2, 2, 1), (None, None, 1, 2, 1, 0, 1)]
    again = flight_table.month_replacement_preview(flight_table.replace_delivered_months(table, delivery), delivery)
    assert {(r.removed_rows, r.added_rows) for r in again.collect()} == {(0, 0)}


def test_clean_to_table_replaces_months_on_rerun(spark, scratch):
    raw = raw_df(spark, {P1: RAW_2008_1, P2: RAW_2008_2})
    table = os.path.join(scratch, "flights")
    ingest.clean_raw_files_to_table(spark, raw, table)
    ingest.clean_raw_files_to_table(spark, raw, table)
    assert flight_table.read_flight_table(spark, table).count() == 5
    for month in (1, 2):
        assert os.listdir(f"{table}/year=2008/month={month}/source_year=2008") == [f"source_month={month}"]


def test_replace_delivered_months_is_idempotent(spark, tiny_dir):
    flights = read_flights(spark, tiny_dir)
    raw = raw_df(spark, {P1: RAW_2008_1})
    delivery = raw_csv.clean_raw_lines(raw).drop("source_file", "source_line")
    once = flight_table.replace_delivered_months(flights, delivery)
    twice = flight_table.replace_delivered_months(once, delivery)
    assert norm_rows(once.collect()) == norm_rows(twice.collect())
    jan = once.where(F.col("flight_date").between(dt.date(2008, 1, 1), dt.date(2008, 1, 31)))
    assert jan.count() == 4


def test_publish_round_trip(spark, tiny_dir, scratch):
    flights = read_flights(spark, tiny_dir)
    odd = spark.createDataFrame(
        [('12,"3', "AA", "ORD", "DFW", dt.date(2008, 1, 1), 5, -3.0, None, True)], flights.schema)
    both = flights.unionByName(odd)
    target = os.path.join(scratch, "extract")
    flight_table.publish_clean_extract(both, target)
    assert any(n.endswith(".gz") for n in os.listdir(target))
    back = flight_table.read_clean_extract(spark, target)
    assert norm_rows(back.collect()) == norm_rows(both.collect())


@pytest.mark.parametrize("job,sql", [
    (ingest.select_months, ingest.SELECT_MONTHS_SQL),
    (ingest.raw_header_bindings, ingest.RAW_HEADER_BINDINGS_SQL),
    (ingest.schema_drift_report, ingest.SCHEMA_DRIFT_REPORT_SQL),
    (ingest.parse_flight_lines, ingest.PARSE_FLIGHT_LINES_SQL),
    (ingest.flight_line_rejects, ingest.FLIGHT_LINE_REJECTS_SQL),
    (ingest.publish_clean_extract, ingest.PUBLISH_CLEAN_EXTRACT_SQL),
])
def test_ingest_jobs_match_sql(spark, small_dir, job, sql):
    assert_matches_sql(job(spark, small_dir), small_dir, sql)


def test_lines_and_rejects_partition_the_input(spark, small_dir):
    from aerolag.sources.tables import read_flight_lines
    total = read_flight_lines(spark, small_dir).count()
    good = ingest.parse_flight_lines(spark, small_dir).count()
    bad = ingest.flight_line_rejects(spark, small_dir).count()
    assert good + bad == total and bad > 0


def test_row_counts_add_up(spark, small_dir):
    from aerolag.sources.tables import read_raw_lines
    raw = read_raw_lines(spark, small_dir)
    counts = ingest.monthly_row_counts(spark, small_dir).where("header_ok")
    sizes = raw.groupBy("file_path").count()
    for r in counts.join(sizes, "file_path").collect():
        assert r.clean_rows + r.rejected_rows == r["count"] - 1
    coverage = ingest.month_coverage_report(spark, small_dir)
    assert coverage.count() == 240
    total_clean = ingest.clean_raw_monthly_files(spark, small_dir).count()
    assert coverage.agg(F.sum("clean_rows")).first()[0] == total_clean


def test_archive_lines_split_into_clean_and_quarantined(spark, small_dir):
    from aerolag.sources.tables import read_archives
    arch = read_archives(spark, small_dir)
    clean = ingest.clean_archive_lines(arch).count()
    bad = ingest.quarantine_archive_lines(arch).count()
    sel = months.with_month(arch, "path", "zip").where("selected")
    lines = archives.expand_archives(sel.select("path", "content")).withColumnRenamed("path", "file_path")
    ok_files = raw_csv.file_headers(lines, selected_only=True, ext="zip").where("header_ok").select("file_path")
    data_lines = lines.where("line_no > 1").join(ok_files, "file_path").count()
    assert clean + bad == data_lines


def test_binary_archive_reader_skips_unselected_months(spark, scratch):
    good = _zip_bytes({"On_Time_On_Time_Performance_2008_1.csv": "\n".join(RAW_2008_1) + "\n"})
    folder = os.path.join(scratch, "arch", "2008")
    os.makedirs(folder)
    for m in (1, 11):
        with open(os.path.join(folder, f"On_Time_On_Time_Performance_2008_{m}.zip"), "wb") as fh:
            fh.write(good)
    every = archives.read_archive_files(spark, os.path.join(scratch, "arch"))
    chosen = archives.read_archive_files(spark, os.path.join(scratch, "arch"), selected_only=True)
    assert every.count() == 2
    assert [r.path.rsplit("/", 1)[-1] for r in chosen.collect()] == ["On_Time_On_Time_Performance_2008_1.zip"]
    assert len(ingest.clean_archive_lines(chosen).collect()) == 4


def test_fail_mode_names_the_bad_file_and_line(spark, scratch):
    import pytest as _pytest
    no_dest = [RAW_2008_1[0].replace('"Dest",', '"Dst",')] + RAW_2008_1[1:]
    with _pytest.raises(ingest.BadDeliveryError, match="2008_1.csv: lacks"):
        ingest.clean_raw_files_to_table(spark, raw_df(spark, {P1: no_dest}), os.path.join(scratch, "t"),
                                        on_error="fail")
    short = RAW_2008_1[:2] + [RAW_2008_1[2][:-1]] + RAW_2008_1[3:]
    with _pytest.raises(ingest.BadDeliveryError, match="line 3: no_trailing_comma"):
        ingest.clean_raw_files_to_table(spark, raw_df(spark, {P1: short}), os.path.join(scratch, "t"),
                                        on_error="fail")
    assert not os.path.exists(os.path.join(scratch, "t"))
    ingest.clean_raw_files_to_table(spark, raw_df(spark, {P1: RAW_2008_1}), os.path.join(scratch, "t"),
                                    on_error="fail")
    assert flight_table.read_flight_table(spark, os.path.join(scratch, "t")).count() == 4


def _partition_files(root):
    out = {}
    for dirpath, _, files in os.walk(root):
        for f in files:
            if f.endswith(".parquet"):
                p = os.path.join(dirpath, f)
                with open(p, "rb") as fh:
                    out[os.path.relpath(p, root)] = fh.read()
    return out


def test_replacing_months_leaves_other_partitions_byte_for_byte(spark, tiny_dir, scratch):
    table = os.path.join(scratch, "flights")
    flight_table.write_flight_table(read_flights(spark, tiny_dir), table)
    before = _partition_files(table)
    delivery = raw_csv.clean_raw_lines(raw_df(spark, {P1: RAW_2008_1})).drop("source_file", "source_line")
    flight_table.write_flight_table(delivery, table, replace_months=True)
    after = _partition_files(table)
    touched = os.path.join("year=2008", "month=1")
    untouched_before = {k: v for k, v in before.items() if not k.startswith(touched)}
    untouched_after = {k: v for k, v in after.items() if not k.startswith(touched)}
    assert untouched_before == untouched_after
    merged = flight_table.read_flight_table(spark, table)
    expected = flight_table.replace_delivered_months(read_flights(spark, tiny_dir), delivery)
    assert norm_rows(merged.collect()) == norm_rows(expected.collect())


def test_dedupe_in_place_keeps_one_copy_of_each_row(spark, tiny_dir, scratch):
    table = os.path.join(scratch, "flights")
    flights = read_flights(spark, tiny_dir)
    flight_table.write_flight_table(flights, table)
    deduped = flight_table.dedupe_table_in_place(spark, table)
    got = norm_rows(deduped.collect())
    assert max(got.values()) == 1
    assert set(got) == set(norm_rows(flights.collect()))


def test_quarantine_rerun_replaces_its_months(spark, scratch):
    bad = list(RAW_2008_1)
    bad[2] = bad[2][:-1]  # made-up damage: the trailing comma is removed
    raw = raw_df(spark, {P1: bad})
    table, quarantine = os.path.join(scratch, "t"), os.path.join(scratch, "q")
    ingest.clean_raw_files_to_table(spark, raw, table, quarantine_path=quarantine)
    ingest.clean_raw_files_to_table(spark, raw, table, quarantine_path=quarantine)
    rows = spark.read.parquet(quarantine).collect()
    assert [(r.line_no, r.reason, r.source_year, r.source_month) for r in rows] == [(3, "no_trailing_comma", 2008, 1)]


def test_a_delivery_keeps_neighbouring_months_and_a_corrected_month_clears_its_rejects(spark, scratch):
    table, quarantine = os.path.join(scratch, "t"), os.path.join(scratch, "q")
    # made-up case: the February file also holds a January flight
    february = [*RAW_2008_2, RAW_2008_2[1].replace("2008-02-29", "2008-01-31")]
    bad = [*RAW_2008_1, RAW_2008_1[1][:-1]]
    for files in ({P1: bad}, {P2: february}, {P1: RAW_2008_1}, {P2: february}):
        ingest.clean_raw_files_to_table(spark, raw_df(spark, files), table, quarantine_path=quarantine)
    dates = sorted(r.flight_date for r in flight_table.read_flight_table(spark, table).collect())
    assert dates == [dt.date(2008, 1, 3)] * 2 + [dt.date(2008, 1, 4)] * 2 + [dt.date(2008, 1, 31), dt.date(2008, 2, 29)]
    assert spark.read.parquet(quarantine).count() == 0


def test_only_the_last_line_break_ends_a_file(spark):
    files = spark.createDataFrame([("f", "a\n\n")], "name string, text string")
    assert [r.line for r in raw_csv.split_lines(files, "name", "text").collect()] == ["a", ""]


def test_texts_are_split_at_either_line_break_by_plain_text_functions(spark):
    # made-up texts with mixed and broken line ends
    texts = {"a\r\nb\nc": ["a", "b", "c"], "a\r\r\nb\r": ["a\r", "b\r"], "\r\n": [""], "\n\r\n": ["", ""], "": [], "é\n€\r\n": ["é", "€"]}
    lines = raw_csv.split_lines(spark.createDataFrame([(t, t) for t in texts], "name string, text string"), "name", "text")
    found = {text: [] for text in texts}
    for row in sorted(lines.collect(), key=lambda r: r.line_no):
        found[row.name].append(row.line)
    assert found == texts
    assert "regexp" not in lines._jdf.queryExecution().optimizedPlan().toString()


def test_load_report_accounts_for_every_line(spark, scratch):
    # made up: January holds a December line, one without a date and two bad ones; March lacks a column
    header = RAW_2008_1[0]
    january = [*RAW_2008_1,
               '2008,2007-12-31,"AA","1","ORD","","DFW","0905",1.00,1.00,0.00,',
               '2008,,"AA","2","ORD","","DFW","0905",1.00,1.00,0.00,',
               '2008,2008-01-05,"AA","3","ORD","","DFW","0905",1.00,1.00,0.00',
               '2008,2008-01-05,"AA","4","ORD","","DFW","0905",1.00,1.00,,']
    march = [header.replace('"Dest"', '"Destination"'), RAW_2008_1[1]]
    raw = raw_df(spark, {P1: january, P2: RAW_2008_2, P2.replace("_2.csv", "_3.csv"): march})
    report = ingest.load_and_count(raw, f"{scratch}/table", f"{scratch}/quarantine")
    assert {tuple(r) for r in report.collect()} == {
        (2008, 1, 4, 0, 2), (2007, 12, 1, 0, 0), (None, None, 1, 0, 0), (2008, 2, 1, 0, 0), (2008, 3, 0, 1, 0)}
    assert report.dtypes == [("year", "int"), ("month", "int"), ("rows_written", "bigint"),
                             ("files_missing_columns", "bigint"), ("lines_quarantined", "bigint")]


def test_load_report_of_nothing(spark, scratch):
    nothing = spark.createDataFrame([], "file_path string, line_no int, line string")
    assert ingest.load_and_count(nothing, f"{scratch}/table", f"{scratch}/quarantine").collect() == []
