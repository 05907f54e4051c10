"""Tests for export failures, task retries and reruns. All files are synthetic."""

import hashlib

import pytest
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import functions as F

from docintake.operators.deliveries import deliver_packages
from docintake.sources import loose_files
from docintake.sources.exports import FileExport
from tests.support.comparing import assert_rows, collect_rows
from tests.support.streams import write_file
from tests.support.tables import make_df

PAGES_SCHEMA = "image_id bigint, client_id bigint, path string, content binary"
TABLES = "image_id bigint, table_idx int, headers array<string>, body_rows array<array<string>>"


def snapshot_folder(folder):
    return {
        str(path.relative_to(folder)): path.is_file() and path.read_bytes()
        for path in folder.rglob("*")
    }


def make_files_df(ids_df):
    return ids_df.selectExpr(
        "id", "string(id) AS path", "binary(repeat('x', int(id))) AS content"
    )


def test_publish_is_idempotent_across_task_retries_and_reruns(spark, tmp_path):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost executor")

    export = FileExport(spark, str(tmp_path))
    ids_df = spark.range(20, numPartitions=2).mapInArrow(
        fail_at_end_of_first_attempt, "id bigint"
    )
    manifest_df = export.publish(make_files_df(ids_df))
    assert_rows(
        manifest_df,
        [(n, str(n), n, hashlib.sha256(b"x" * n).hexdigest()) for n in range(20)],
    )
    before = snapshot_folder(tmp_path)
    assert {name for name in before if not name.startswith("_manifest")} == set(
        map(str, range(20))
    )
    export.publish(make_files_df(spark.range(20, numPartitions=3)))
    assert snapshot_folder(tmp_path) == before

    (tmp_path / "3").write_bytes(b"altered")
    with pytest.raises(Exception, match="Changed since export: 3"):
        export.read().collect()


def test_failed_delivery_publishes_nothing_and_keeps_previous_version_readable(
    spark, tmp_path, with_settings
):
    with_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    export = FileExport(spark, str(tmp_path))
    tables_df = make_df(spark, TABLES, [(1, 0, ["é"], [["a,b"]]), (9, 0, ["x"], [])])

    def deliver(content, client_id=7):
        pages = [
            (1, client_id, "scans/a.jpg", content),
            (2, None, "scans/b", b"same"),
            (3, None, "scans/c", b"same"),
        ]
        return deliver_packages(make_df(spark, PAGES_SCHEMA, pages), tables_df, export)

    # Create a file at the client's directory path so that writing its package fails.
    (tmp_path / "client_8").touch()
    with pytest.raises(Exception, match="client_8"):
        deliver(b"first", client_id=8)
    with pytest.raises(FileNotFoundError):
        export.manifest()

    def collect_delivered_rows():
        return collect_rows(
            export.read("stored_path"),
            "image_id",
            F.substring_index("stored_path", "/", 1),
            "content",
        )

    deliver(b"first")
    unassigned_rows = [(2, "unassigned", b"same"), (3, "unassigned", b"same")]
    assert collect_delivered_rows() == (
        first_delivery := [
            (1, "client_7", ',é\n0,"a,b"\n'.encode()),
            (1, "client_7", b"first"),
            *unassigned_rows,
        ]
    )
    updated_df = make_df(
        spark, PAGES_SCHEMA, [(1, 7, "scans/a.jpg", b"new"), (2, 8, "b", b"")]
    ).coalesce(1)
    with pytest.raises(Exception, match="client_8"):
        deliver_packages(updated_df, tables_df, export)
    assert (
        b"new" in snapshot_folder(tmp_path).values()
        and collect_delivered_rows() == first_delivery
    )
    deliver(b"new")
    assert collect_delivered_rows() == [
        first_delivery[0],
        (1, "client_7", b"new"),
        *unassigned_rows,
    ]


def test_filesystem_unsupported_by_arrow_fails_fast_unless_mounted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(loose_files, "_MOUNTS", {})
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.desk.link./shared", tmp_path.as_uri()
    )
    with pytest.raises(ValueError, match="loose_files.mount"):
        loose_files.write_files(
            make_files_df(spark.range(3)), "viewfs://desk/shared/out"
        )
    loose_files.mount(
        "viewfs://desk/shared",
        fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem()),
    )
    export = FileExport(spark, "viewfs://desk/shared/out")
    export.publish(make_files_df(spark.range(3, numPartitions=1)))
    assert collect_rows(export.read(), "content") == [(b"",), (b"x",), (b"xx",)]
    assert (tmp_path / "out" / "2").read_bytes() == b"xx"


@pytest.mark.parametrize(
    ("rows", "complaint"),
    [
        ([("a", b"1"), ("b", b""), ("a", b"2")], "Several rows have the path 'a'"),
        ([("_manifest/index.json", b"{}")], "manifest's folder"),
        ([("a", None)], "no content"),
    ],
)
def test_invalid_rows_abort_publish(spark, tmp_path, rows, complaint):
    export = FileExport(spark, str(tmp_path))
    export.publish(make_files_df(spark.range(2, numPartitions=1)))
    for _ in range(2):
        with pytest.raises(Exception, match=complaint):
            export.publish(make_df(spark, "path string, content binary", rows))
    assert collect_rows(export.manifest(), "path") == [("0",), ("1",)]


def test_audit_reports_all_mismatches_and_republish_skips_intact_files(spark, tmp_path):
    export = FileExport(spark, str(tmp_path))
    files_df = make_files_df(spark.range(5, numPartitions=2))
    export.publish(files_df)
    write_file(tmp_path, "1", b"x", modified=1000)
    write_file(tmp_path, "2", b"xy")
    write_file(tmp_path, "3", b"")
    (tmp_path / "4").unlink()
    write_file(tmp_path, "_manifest2/.stray", b"abc")
    statuses = [
        (0, 0, "intact"),
        (1, 1, "intact"),
        (2, 2, "altered"),
        (3, 0, "altered"),
        (4, None, "missing"),
    ]
    unlisted_row = ("_manifest2/.stray", None, 3, "unlisted")
    columns = ("path", "id", "found_size", "status")
    assert_rows(
        export.audit().select(*columns),
        [*((str(row[0]), *row) for row in statuses), unlisted_row],
    )

    export.publish(files_df)
    assert_rows(
        export.audit().filter("status != 'intact'").select(*columns), [unlisted_row]
    )
    assert (tmp_path / "1").stat().st_mtime == 1000
