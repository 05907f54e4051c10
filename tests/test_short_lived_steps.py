"""Check that intermediate tables are cleaned up when their context or micro-batch ends, and other tables are retained."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from urllib.parse import urlparse

import pytest

from docintake.session import (
    materialize,
    new_temp_path,
    short_lived_steps,
    write_and_read,
)
from docintake.sources.stored import AppendTable
from docintake.streaming.running import run_batches
from tests.support.comparing import collect_rows


def get_table_dir(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_context_removes_only_its_own_intermediate_tables_even_on_error(spark):
    df = spark.range(3)
    retained_dfs = [materialize(df)]
    with pytest.raises(InterruptedError), short_lived_steps(
        spark
    ), ThreadPoolExecutor() as pool:
        outer_df = materialize(df)
        with short_lived_steps(spark):
            inner_dir = get_table_dir(materialize(outer_df))
        assert not inner_dir.exists() and outer_df.count() == 3
        retained_dfs += [
            write_and_read(outer_df, new_temp_path(spark, "result")),
            pool.submit(materialize, df).result(),
        ]
        raise InterruptedError
    retained_dfs.append(materialize(df))
    assert (
        not get_table_dir(outer_df).exists()
        and [retained_df.count() for retained_df in retained_dfs] == [3] * 4
    )


def test_stream_retains_output_and_removes_intermediate_tables(spark, tmp_path):
    table = AppendTable(spark, f"{tmp_path}/table")
    intermediate_dirs = []

    def write_batch(batch_df, load_name):
        intermediate_df = materialize(batch_df)
        intermediate_dirs.append(get_table_dir(intermediate_df))
        table.load(intermediate_df, load_name)

    spark.range(4, numPartitions=2).write.parquet(f"{tmp_path}/feed")
    stream_df = (
        spark.readStream.schema("id bigint")
        .option("maxFilesPerTrigger", 1)
        .parquet(f"{tmp_path}/feed")
    )
    run_batches(stream_df, write_batch, f"{tmp_path}/progress")
    assert [path.exists() for path in intermediate_dirs] == [False, False]
    assert collect_rows(table.read()) == [(0,), (1,), (2,), (3,)]
