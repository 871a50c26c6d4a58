"""Stored tables are overwritten atomically, survive failed writes and account for every input line."""

from __future__ import annotations

import re
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lossrun import runtime
from lossrun.plans import ingestion
from lossrun.sources.keyed_table import KeyedTable
from lossrun.sources.store import Store
from tests.made_up_tables import POLICY_LINES, write_table, write_tables
from tests.support import assert_same_rows, to_sorted_pandas, session_options


def test_failed_write_preserves_last_committed_version(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.write("numbers", spark.range(3))
    with pytest.raises(PySparkException):
        store.write(
            "numbers", spark.range(9).where(F.assert_true(F.col("id") < 8).isNull())
        )
    assert store.read("numbers").count() == 3
    store.write("numbers", store.read("numbers").where("id > 0"))
    assert store.read("numbers").count() == 2


def test_partitioned_tables_preserve_schema_even_when_empty(spark, tmp_path):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "lane string, n int")
    store = Store(spark, tmp_path)
    for input_df in (df, df.limit(0)):
        store.write("lanes", input_df, partition_by=["lane"])
        assert_same_rows(store.read("lanes"), input_df)
    with pytest.raises(FileNotFoundError):
        store.read("absent")


def test_upserts_apply_in_order_across_compactions_and_ignore_replays(spark, tmp_path):
    table = KeyedTable(Store(spark, tmp_path), ["id"], max_updates=2)
    expected = {}
    for revision in range(6):
        updates = {revision: revision, revision % 2: revision}
        for batch in (updates, {99: 99}):
            table.upsert(
                spark.createDataFrame(list(batch.items()), "id int, value int"),
                revision,
            )
        expected |= updates
        assert sorted(table.read().collect()) == sorted(expected.items())


def test_small_upserts_avoid_full_rewrite_and_lookups_prune_partitions(
    spark, tmp_path, as_if_large, capsys
):
    store = Store(spark, tmp_path)
    table = KeyedTable(store, ["id"], max_updates=2)
    for revision, n_rows in enumerate([1000, 5, 4, 3, 2, 1]):
        table.upsert(spark.range(n_rows).withColumn("value", F.lit(revision)))
    assert store.names() == ["000000000-full-20", "000000005-merged"]
    matched_df = table.rows_for(
        spark.createDataFrame([(0,), (3,), (77,), (-1,), (None,)], "id long")
    )
    assert dict(matched_df.collect()) == {0: 5, 3: 2, 77: 0}
    matched_df.explain("formatted")
    plan = capsys.readouterr().out
    assert re.search(r"PartitionFilters: \[key_bucket\S* IN \(\d+(,\d+){,4}\)", plan)
    assert table.read().count() == 1000


def test_overwrite_deletes_only_old_versions_written_by_current_application(
    spark, tmp_path
):
    store = Store(spark, tmp_path / "own")
    for n_rows in (1, 2):
        store.write("numbers", spark.range(n_rows))
    assert [path.name for path in (tmp_path / "own/numbers").iterdir()] == ["v000002"]
    copied_dir = shutil.copytree(tmp_path / "own", tmp_path / "inherited")
    assert Store(spark, copied_dir).write("numbers", spark.range(3)).count() == 3
    assert [path.parent.name for path in copied_dir.glob("numbers/*/_retired")] == [
        "v000002"
    ]
    assert any(copied_dir.glob("numbers/v000002/*.parquet"))


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_df = runtime.materialise(spark.range(3))
    with runtime.scratch_scope(spark):
        (scoped_df,) = runtime.run_in_parallel(
            spark, [lambda: runtime.materialise(spark.range(3))]
        )
        files = scoped_df.inputFiles()
    assert not any(Path(file.removeprefix("file:")).exists() for file in files)
    assert unscoped_df.count() == 3


def test_scratch_tables_are_written_to_shared_dir(spark):
    shared_dir = runtime.get_shared_dir(spark).removeprefix("file:")
    assert all(
        shared_dir in file for file in runtime.materialise(spark.range(3)).inputFiles()
    )


def test_collect_bounded_raises_above_row_limit(spark):
    with pytest.raises(ValueError, match="at most 2 numbers"):
        runtime.collect_bounded(spark.range(3), 2, "numbers")


def test_size_limits_are_read_from_session_config(spark):
    with session_options(spark, {"spark.lossrun.rowsPerSlice": "5"}):
        assert runtime.get_size_limit(spark, "rowsPerSlice") == 5


def test_missing_required_column_raises(spark, tmp_path: Path):
    data_dir = write_tables(tmp_path, {})
    pq.write_table(pa.table({"id_pol": [1]}), tmp_path / "claim_amounts.parquet")
    with pytest.raises(ValueError, match="claim_amount"):
        ingestion.analytical_table(spark, data_dir)


def test_every_input_line_is_loaded_superseded_or_quarantined(
    spark, awkward_data, tmp_path
):
    for _ in range(2):
        table = to_sorted_pandas(
            ingestion.extract_to_analytical_table(spark, awkward_data, tmp_path),
            "id_pol",
        )
    store = Store(spark, tmp_path)
    assert table["id_pol"].tolist() == [1, 2, 3, 4, 999999999999999999]
    assert table.loc[0, ["claim_nb", "total_claim_amount", "num_claims"]].tolist() == [
        2,
        17.5,
        3,
    ]
    assert store.read("superseded_policy_lines").count() == 1
    reason_counts = (
        to_sorted_pandas(store.read("quarantine/policy_lines"))["reason"]
        .value_counts()
        .to_dict()
    )
    assert reason_counts == {
        "header": 1,
        "blank_line": 2,
        "wrong_field_count": 3,
        "bad_policy_number": 3,
    }
    assert len(table) + 1 + sum(reason_counts.values()) == len(POLICY_LINES)
    assert to_sorted_pandas(store.read("quarantine/extract_claims"))[
        "id_pol"
    ].tolist() == [77]
