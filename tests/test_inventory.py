"""Tests for recursive file listing on the executors, using synthetic directory trees."""

import os
import random

import pytest
from pyarrow import fs
from pyspark.sql import functions as F

from docintake.sources import loose_files
from docintake.sources.inventory import list_tree
from tests.support.comparing import assert_rows
from tests.support.streams import write_file


@pytest.mark.parametrize("through_arrow", [False, True])
def test_lists_each_file_once_with_size_and_modification_time(
    spark, tmp_path, monkeypatch, through_arrow
):
    monkeypatch.setattr(loose_files, "_MOUNTS", {})
    if through_arrow:
        loose_files.mount(
            f"file:{tmp_path}",
            fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem()),
        )
    rng = random.Random(0)
    dir_names = ["a", "_b", ".c", "d e+%20", "k=é", "[*]"]
    dirs = (rng.choices(dir_names, k=rng.randrange(4)) for _ in range(200))
    files = [
        ("/".join([*dir_parts, f"{idx}.jpg"]), idx % 3, 1000 * idx)
        for idx, dir_parts in enumerate(dirs)
    ]
    for path, length, mtime in files:
        write_file(tmp_path, path, b"x" * length, mtime)
    (tmp_path / "nothing").mkdir()
    assert_rows(
        list_tree(spark, str(tmp_path)).select(
            "path", "length", F.unix_seconds("modification_time")
        ),
        files,
    )


def test_handles_skipped_directories_bad_symlinks_and_non_utf8_names(spark, tmp_path):
    for name in ("a/kept", "old/deep/file", os.fsdecode(b"\xff.jpg")):
        write_file(tmp_path, name)
    for name, target in {
        "circle": tmp_path,
        "broken": "nowhere",
        "itself": "itself",
        "alias": "kept",
    }.items():
        (tmp_path / "a" / name).symlink_to(target)
    files_df = list_tree(spark, str(tmp_path), skip=F.col("path") == "old")
    assert_rows(files_df.select("path"), zip(["a/kept", "a/alias", "�.jpg"]))
    assert list_tree(spark, f"{tmp_path}/absent").isEmpty()
