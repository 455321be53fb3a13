import zipfile
from datetime import date

import pyarrow as pa
import pytest
from pyarrow.fs import LocalFileSystem
from pyspark.sql import functions as F

from siteroll.sources.workbooks import read_workbooks
from siteroll.storage import xlsx
from siteroll.storage.files import publish
from siteroll.storage.workbooks import WorkbookWriter
from tests.builders import collect_sorted
from tests.sheets import read_sheets

EDGE_CASE_TEXTS = [
    *("007", "=1+1", " Ação & <Cia> ", 'a"b\nc\r\nd\te', "\x00\x01\x1f", "\uffff"),
    *("_x0041_", "_x0041\x01", "]]>", "😀", "x" * 40_000),
]


def paths(spark, *keys):
    return spark.createDataFrame(
        [(k, f"sub dir/{k}%20.xlsx") for k in keys], "key string, path string"
    )


def test_cell_values_and_types_round_trip(spark, tmp_path):
    rows = [
        (number, text, 2**62 + number, date(2024, 2, 29), 0.5)
        for number, text in enumerate(EDGE_CASE_TEXTS)
    ]
    edge_case_rows = [
        (98, None, None, None, None),
        (99, "", -1, date(1850, 1, 2), float("inf")),
    ]
    schema = "key string, n int, text string, amount bigint, day date, share double"
    df = spark.createDataFrame(
        [("a", *row) for row in reversed(rows + edge_case_rows)], schema
    )
    WorkbookWriter(str(tmp_path), "key", "n", "dados").write(df, paths(spark, "a"))

    assert read_sheets(tmp_path / "sub dir/a%20.xlsx") == {
        "dados": [
            tuple(df.columns[1:]),
            *rows,
            edge_case_rows[0],
            (99, "", -1, "1850-01-02", "inf"),
        ]
    }
    actual_rows = collect_sorted(
        read_workbooks(spark, tmp_path, ["text"]), "sheet_row", "text"
    )
    assert [text for _, text in actual_rows] == EDGE_CASE_TEXTS


def test_writes_one_file_per_listed_group_and_skips_unlisted_groups(spark, tmp_path):
    df = spark.createDataFrame([("a", 1), ("unlisted", 2)], "key string, n int")
    manifest = WorkbookWriter(str(tmp_path), "key", "n", "dados").write(
        df, paths(spark, "a", "b")
    )
    assert collect_sorted(manifest, "group", "row_count", "column_count") == [
        ("a", 1, 1),
        ("b", 0, 1),
    ]
    assert sorted(file.name for file in (tmp_path / "sub dir").iterdir()) == [
        "a%20.xlsx",
        "b%20.xlsx",
    ]
    assert read_sheets(tmp_path / "sub dir/b%20.xlsx") == {"dados": [("n",)]}


def test_large_group_is_rendered_across_partitions_into_one_file(
    spark, tmp_path, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    groups = {
        "big": [None, *range(500)],
        "copies": [1] * 120,
        "full": list(range(50)),
        "one": [7],
    }
    rows = [
        (key, number) for key, numbers in groups.items() for number in reversed(numbers)
    ]
    df = spark.createDataFrame(rows, "key string, n int")
    writer = WorkbookWriter(str(tmp_path), "key", "n", "dados", sheet_rows=50)
    manifest = collect_sorted(
        writer.write(df, paths(spark, *groups)), "group", "path", "row_count"
    )

    assert len(manifest) == len(list(tmp_path.rglob("*.xlsx"))) == len(groups)
    for key, path, row_count in manifest:
        offsets = range(0, len(groups[key]), 50)
        sheet_names = [
            "dados",
            *(f"dados_{number}" for number in range(2, len(offsets) + 1)),
        ]
        sheets = [
            list(zip(["n", *groups[key][offset : offset + 50]])) for offset in offsets
        ]
        assert read_sheets(tmp_path / path) == dict(
            zip(sheet_names, sheets, strict=True)
        )
        assert row_count == len(groups[key])
    group_partitions = (
        writer.rendered(df).select("group", F.spark_partition_id()).distinct()
    )
    assert group_partitions.filter("group = 'big'").count() > 2


def test_sheet_requiring_zip64_is_readable(tmp_path, monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 5000)
    chunks = list(xlsx.render_rows([pa.record_batch({"n": range(60_000)})], 0, 10**6))
    with pa.OSFile(str(tmp_path / "a.xlsx"), "w") as stream:
        xlsx.write_workbook(
            stream, [c._replace(packed=None) for c in chunks] + chunks, ["n"], "a"
        )
    assert len(chunks) == 2
    assert read_sheets(tmp_path / "a.xlsx") == {"a": list(zip(["n", *range(60_000)]))}


def test_overwrite_with_smaller_report_leaves_no_stale_rows(spark, tmp_path):
    writer = WorkbookWriter(str(tmp_path), "key", "id", "dados", sheet_rows=10)
    for size in (35, 3):
        writer.write(
            spark.range(size).selectExpr("'a' AS key", "id"), paths(spark, "a")
        )
        df = read_workbooks(spark, tmp_path, ["id"], continued=True)
        assert [int(text) for _, text in collect_sorted(df, "sheet_row", "id")] == list(
            range(size)
        )


def test_failed_write_preserves_existing_file(tmp_path):
    target = tmp_path / "report.xlsx"
    target.write_bytes(b"earlier")
    with pytest.raises(RuntimeError), publish(LocalFileSystem(), str(target)) as stream:
        stream.write(b"half")
        raise RuntimeError("executor lost")
    assert [file.read_bytes() for file in tmp_path.iterdir()] == [b"earlier"]
