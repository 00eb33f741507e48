"""Tests for readers, writers, the shared workspace and stored tables."""

import os
from pathlib import Path

import pyarrow as pa
import pytest

from larder.session import settings_unless_set
from larder.sources import schemas, stored_tables, workspace
from larder.sources.readers import split_into_batches, read_input
from larder.sources.schemas import MissingColumnsError
from larder.sources.sinks import run_concurrently, write_csv
from larder.sources.stored_tables import KeyedTable, partition_by_id_range
from tests.builders import (
    assert_same_rows,
    make_df,
    line,
    plans_written,
    raw_sales,
    make_recipe,
    rows,
    stopped_at,
    write_parquet,
)


def create_key_amount_df(spark, *entries):
    keys, amounts = zip(*entries)
    return spark.createDataFrame(
        pa.table({"key": keys, "amount": pa.array(amounts, pa.float64())})
    )


def test_csv_output_round_trips(spark, tmp_path):
    recipes_df = make_df(
        spark,
        [make_recipe(" a\t", 'Hot, "Sweet"\n\\', 1), make_recipe("b", None, None)],
        schemas.RECIPE_SHEET_SCHEMA,
    )
    write_csv(recipes_df, f"{tmp_path}/recipes.csv")
    assert_same_rows(
        read_input(spark, f"{tmp_path}/recipes.csv", schemas.RECIPE_SHEET_SCHEMA),
        recipes_df,
    )


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    path = tmp_path / "recipes.csv"
    path.write_text(
        " Items_Qty_In_Grams ,note,pizza_ingredients,pizza_name_id\r\n40 g,-,Salt,a\r\n",
        "utf-8-sig",
    )
    assert rows(read_input(spark, str(path), schemas.RECIPE_SHEET_SCHEMA)) == [
        ("a", "Salt", "40 g")
    ]


def test_missing_column_raises_instead_of_returning_nulls(spark, tmp_path):
    path = write_parquet(
        tmp_path / "sales.parquet", [line()], schemas.SALES_SHEET_SCHEMA
    )
    with pytest.raises(
        MissingColumnsError, match="sales.parquet: .* line_id, order_id, received_at;"
    ):
        read_input(spark, path, schemas.SALES_SCHEMA)


def test_batches_contain_every_row_once_in_order(spark):
    backlog_df = raw_sales(spark, [line(line_id=day, on=day) for day in (8, 0, 1, 4)])
    assert [
        rows(batch_df, "line_id")
        for batch_df in split_into_batches(backlog_df, "received_at")
    ] == [
        [(0,), (1,)],
        [(4,)],
        [(8,)],
    ]


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path, second_path = (
        workspace.make_scratch_path(spark, "job") for _ in range(2)
    )
    assert first_path != second_path
    assert spark.conf.get(workspace.CHECKPOINT_DIR_KEY) in first_path


def test_local_temp_folder_is_rejected_on_cluster():
    assert os.path.isdir(workspace.create_local_temp_folder("local[2]"))
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_DIR_KEY):
        workspace.create_local_temp_folder("yarn")


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])


def create_letter_partitioned_table(spark, folder):
    return KeyedTable(spark, folder, ["key"], "ascii(key)")


def test_merge_replaces_all_rows_for_key(spark, folder):
    table = create_letter_partitioned_table(spark, folder)
    table.replace(
        create_key_amount_df(spark, ("a", 1), ("a", 2), ("b", 3), ("c", 4), ("c", 4))
    )
    snapshot_df = table.read()
    table.merge(
        create_key_amount_df(spark, ("a", 5), ("d", 6), ("d", 7)),
        clear=create_key_amount_df(spark, ("a", 0), ("b", 0)),
    )
    reopened_table = KeyedTable(spark, folder, ["key"])
    assert rows(reopened_table.read()) == [
        ("a", 5),
        ("c", 4),
        ("c", 4),
        ("d", 6),
        ("d", 7),
    ]
    reopened_table.merge(
        create_key_amount_df(spark, ("b", 8)),
        clear=create_key_amount_df(spark, ("d", 0)),
    )
    assert rows(table.read()) == [("a", 5), ("b", 8), ("c", 4), ("c", 4)]
    assert rows(snapshot_df) == [("a", 1), ("a", 2), ("b", 3), ("c", 4), ("c", 4)]


def test_merge_shuffles_only_new_rows_and_limits_file_count(spark, folder):
    table = create_letter_partitioned_table(spark, folder)
    table.replace(create_key_amount_df(spark, ("a", 1), ("a0", 1), ("b", 2)))
    with plans_written() as plans:
        table.merge(create_key_amount_df(spark, ("a0", 0)))
    (plan,) = plans["output"]
    assert plan.count("Exchange hashpartitioning") == 1
    assert (
        plan.index("Union")
        < plan.index("Exchange hashpartitioning")
        < plan.index("BroadcastHashJoin")
    )
    for i in range(1, 6):
        table.merge(create_key_amount_df(spark, (f"a{i}", i)))
        assert len(table.read().inputFiles()) <= 5
    assert rows(table.read()) == [("a", 1), *((f"a{i}", i) for i in range(6)), ("b", 2)]


def test_merge_with_compaction_shuffles_rows_once(spark, folder, monkeypatch):
    monkeypatch.setattr(stored_tables, "_MAX_FILES_PER_PARTITION", 1)
    table = create_letter_partitioned_table(spark, folder)
    table.replace(
        create_key_amount_df(
            spark, (None, 1), ("a", 1), ("a", 1), ("a0", None), ("a0", None)
        )
    )
    with settings_unless_set(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), plans_written() as plans:
        table.merge(create_key_amount_df(spark, ("a", 2)))
    (plan,) = plans["output"]
    assert plan.count("Exchange hashpartitioning") == 1
    assert "SortMergeJoin" not in plan
    assert rows(table.read()) == [(None, 1), ("a", 2), ("a0", None), ("a0", None)]


def test_merge_exceeding_broadcast_limit_is_atomic(spark, folder, monkeypatch):
    monkeypatch.setattr(stored_tables, "_BROADCAST_KEYS", 2)
    table = create_letter_partitioned_table(spark, folder)
    initial_rows = [("a1", 1), ("a4", 1), ("b1", 1), ("b2", 1), ("c", 1)]
    table.replace(create_key_amount_df(spark, *initial_rows))
    changes = create_key_amount_df(
        spark, ("a1", 2), ("a2", 2), ("a3", 2), ("b1", 2), ("d", 2)
    ), create_key_amount_df(spark, ("c", 0))
    with stopped_at(stored_tables, "write_text"):
        table.merge(*changes)
    assert rows(table.read()) == initial_rows
    table.merge(*changes)
    assert rows(table.read()) == [
        ("a1", 2),
        ("a2", 2),
        ("a3", 2),
        ("a4", 1),
        ("b1", 2),
        ("b2", 1),
        ("d", 2),
    ]


def test_uncommitted_write_is_ignored(spark, folder):
    table = create_letter_partitioned_table(spark, folder)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(create_key_amount_df(spark, ("a", 1)))
    with stopped_at(stored_tables, "write_text"):
        table.merge(create_key_amount_df(spark, ("a", 9)))
    # Simulate a truncated version file that a killed job might leave behind.
    Path(folder, "versions", "00000001.json").write_text('{"half a": ')
    assert rows(table.read()) == [("a", 1)]
    table.merge(create_key_amount_df(spark, ("b", 2)))
    assert rows(table.read()) == [("a", 1), ("b", 2)]


def test_add_is_idempotent_per_batch(spark, folder):
    table = create_letter_partitioned_table(spark, folder)
    for batch_id in (0, 0, 1, 2, 2, 3):
        table.add(
            create_key_amount_df(spark, ("a", 0.1), ("a", 1), (f"k{batch_id}", 1)),
            batch_id,
        )
    assert rows(table.read()) == [
        ("a", 4.4),
        ("k0", 1),
        ("k1", 1),
        ("k2", 1),
        ("k3", 1),
    ]
    assert len(table.superseded_folders()) == 6
    assert not any(
        old_folder in path
        for old_folder in table.superseded_folders()
        for path in table.read().inputFiles()
    )


def test_appended_files_are_compacted(spark, folder):
    table = create_letter_partitioned_table(spark, folder)
    for batch_id in (*range(9), 8):
        table.append(create_key_amount_df(spark, (f"a{batch_id}", batch_id)), batch_id)
    assert rows(table.read()) == [(f"a{batch_id}", batch_id) for batch_id in range(9)]
    assert len(table.read().inputFiles()) == 2


def test_table_is_readable_after_all_rows_are_deleted(spark, folder):
    table = create_letter_partitioned_table(spark, folder)
    row_df = create_key_amount_df(spark, ("a", 1))
    table.replace(row_df)
    table.merge(row_df.limit(0), clear=row_df)
    assert rows(table.read(), "key", "amount") == []


def test_id_range_partition_count_is_bounded_regardless_of_distribution(spark):
    ids_df = spark.range(200_000).selectExpr("id", "xxhash64(id) AS scattered")
    for column in ids_df.columns:
        assert (
            3
            <= ids_df.selectExpr(partition_by_id_range(ids_df, column))
            .distinct()
            .count()
            <= 5
        )
