import json
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from staycast.model import Leaf, Split, TreeModel
from staycast.operators.monitoring import Baseline
from staycast.plans.baseline import save_baseline
from staycast.schema import USAGE_INPUT_SCHEMA
from staycast.sources import files, models, scratch, storage
from staycast.sources.editions import (
    append_batch_idempotently,
    resolve_committed_path,
    publishing,
)
from staycast.sources.keyed import VersionedKeyedTable
from tests.helpers import assert_rows_equal, outage, table

PAIRS_SCHEMA = {"key": "string", "amount": "double"}
STUMP = TreeModel(
    {0: Split("b", 0.1 + 0.2, Leaf(-1 / 3, 3), Leaf(2.0, 1), 4)}, ("a", "b"), {"lr": 1}
)


def make_pairs_df(spark, *rows):
    return files.create_small_dataframe(spark, rows, PAIRS_SCHEMA)


def publish_csv(df, path, kind):
    with publishing(df.sparkSession, path, kind) as output_dir:
        files.write_csv(df, output_dir)


def test_read_parquet_is_case_insensitive_and_reports_missing_columns(spark, tmp_path):
    files.write_parquet(table(spark, "User_id int, Extra int", [(1, 2)]), str(tmp_path))
    ids = files.read_parquet(spark, str(tmp_path), {"user_id": "bigint"})
    assert ids.dtypes == [("user_id", "bigint")]
    with pytest.raises(ValueError, match="lacks the columns call_type, duration"):
        files.read_parquet(spark, str(tmp_path), USAGE_INPUT_SCHEMA)


def test_csv_round_trip_preserves_special_characters_and_double_precision(
    spark, tmp_path
):
    rows = [
        (None, 0.1 + 0.2),
        ("", 5e-324),
        (" padded\t", None),
        ('a,"b"\nc\\', -1e300),
    ]
    rows += [("\0", 0.0), ("null", 1.0)]
    files.write_csv(make_pairs_df(spark, *rows), str(tmp_path))
    stored = files.read_csv(spark, str(tmp_path), PAIRS_SCHEMA, multiline=True)
    assert set(map(tuple, stored.collect())) == set(rows)


def test_read_csv_infers_schema(spark, tmp_path):
    (tmp_path / "plain.csv").write_text("key,amount\na,1.5\n")
    assert files.read_csv(spark, f"{tmp_path}/plain.csv").dtypes == list(
        PAIRS_SCHEMA.items()
    )


# Both files are intentionally malformed.
@pytest.mark.parametrize("text", ["amount,key\n1,2\n", "key,amount\na,lots\n"])
def test_read_csv_fails_on_header_mismatch_or_invalid_value(spark, tmp_path, text):
    (tmp_path / "bad.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        files.read_csv(spark, f"{tmp_path}/bad.csv", PAIRS_SCHEMA).collect()


def test_publishing_replaces_only_tables_of_the_same_kind(spark, tmp_path):
    path = f"{tmp_path}/odd {{name}}"
    publish_csv(make_pairs_df(spark, ("old", 1.0)), path, "pairs")
    new_df = make_pairs_df(spark, ("new", 2.0))
    with pytest.raises(FileExistsError):
        files.write_csv(new_df, path)
    for other_kind in ("pair", "pairs-too"):
        with pytest.raises(FileExistsError):
            publish_csv(new_df, path, other_kind)
    publish_csv(new_df, path, "pairs")
    parts = Path(resolve_committed_path(spark, path)).glob("part-*")
    assert [part.read_text() for part in parts] == ["key,amount\nnew,2.0\n"]


def test_writes_do_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for target in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            files.write_parquet(make_pairs_df(spark, ("a", 1.0)), str(target))
        with pytest.raises(FileExistsError):
            publish_csv(make_pairs_df(spark, ("a", 1.0)), str(target), "pairs")
    assert (tmp_path / "notes.txt").read_text() == "keep"


@pytest.mark.parametrize("partition_by", [[], ["key"]])
def test_writes_do_not_overwrite_unrelated_tables(spark, tmp_path, partition_by):
    path = str(tmp_path / "foreign")
    df = make_pairs_df(spark, ("a", 1.0))
    df.write.partitionBy(*partition_by).parquet(path)
    writes = [
        lambda: files.write_parquet(df, path, partition_by=partition_by),
        lambda: publish_csv(df, path, "pairs"),
        lambda: models.save_model(spark, STUMP, path),
        lambda: save_baseline(spark, Baseline({"a": []}, {"a": [1]}), path),
    ]
    for write in writes:
        with pytest.raises(FileExistsError):
            write()
    assert_rows_equal(spark.read.parquet(path).select(*PAIRS_SCHEMA), df)


def test_failed_save_leaves_previous_model_loadable(
    spark, small, tmp_path, monkeypatch
):
    models.save_model(spark, STUMP, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(storage, "write_text", outage)
        models.save_model(spark, small.model(), str(tmp_path))
    assert models.load_model(spark, str(tmp_path)) == STUMP


def test_batch_append_is_idempotent_after_crash(spark, tmp_path, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(storage, "move_parts", outage)
        append_batch_idempotently(
            make_pairs_df(spark, ("a", 1.0), ("a", 1.0)), str(tmp_path), "first"
        )
    for batch_id in ("first", "second", "first", "second"):
        append_batch_idempotently(
            make_pairs_df(spark, (batch_id, 2.0)), str(tmp_path), batch_id
        )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path)), [("a", 1.0), ("a", 1.0), ("second", 2.0)]
    )


def test_rejects_uncommitted_directory(spark, tmp_path):
    (tmp_path / "part-0.csv").write_text("key,amount\n")
    with pytest.raises(FileNotFoundError):
        files.require_complete(spark, str(tmp_path))
    files.require_complete(spark, f"{tmp_path}/part-0.csv")


def test_saved_model_round_trips_and_replaces_previous_version(spark, small, tmp_path):
    for model in (small.model(), STUMP):
        models.save_model(spark, model, str(tmp_path))
        assert models.load_model(spark, str(tmp_path)) == model


def test_rejects_uncommitted_unknown_and_oversized_models(
    spark, small, tmp_path, monkeypatch
):
    files.write_parquet(
        models.build_node_table(spark, STUMP, "unfinished"), str(tmp_path)
    )
    with pytest.raises(FileNotFoundError):
        models.load_model(spark, str(tmp_path))
    with pytest.raises(LookupError):
        small.model("retired")
    monkeypatch.setattr(models, "MAX_NODES", 100)
    with pytest.raises(ValueError, match="more than 100"):
        small.model()


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    root = scratch.ensure_checkpoint_root(spark).removeprefix("file:")
    materialized = scratch.materialize(make_pairs_df(spark, ("a", 1.0)))
    assert materialized.inputFiles() and all(
        root in path for path in materialized.inputFiles()
    )


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.ensure_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))


def test_upserts_replace_all_rows_per_key_across_compactions(spark, tmp_path):
    keyed_table = VersionedKeyedTable(
        spark, str(tmp_path), PAIRS_SCHEMA, ["key"], max_layers=3
    )
    assert_rows_equal(keyed_table.read(), [])
    updates = [
        [("a", 1.0), ("a", 1.0), ("b", 1.0), (None, 1.0)],
        [("a", 2.0)],
        [],
        [(None, 4.0), ("b", 4.0), ("b", 4.5)],
        [("b", 5.0), ("c", 5.0)],
    ]
    snapshots = [[]]
    for version, rows in enumerate(updates):
        assert keyed_table.upsert(make_pairs_df(spark, *rows), version)
        snapshots.append(
            [row for row in snapshots[-1] if row[0] not in dict(rows)] + rows
        )
    for version, expected in enumerate(snapshots[1:]):
        assert_rows_equal(keyed_table.read(as_of=version), expected)
    assert len({Path(path).parent for path in keyed_table.read().inputFiles()}) <= 3


def test_replayed_stale_and_failed_upserts_leave_table_unchanged(spark, tmp_path):
    keyed_table = VersionedKeyedTable(spark, str(tmp_path), PAIRS_SCHEMA, ["key"])
    keyed_table.upsert(make_pairs_df(spark, ("a", 1.0)), 5)
    assert not keyed_table.upsert(make_pairs_df(spark, ("a", 2.0)), 5)
    with pytest.raises(ValueError, match="already past"):
        keyed_table.upsert(make_pairs_df(spark, ("a", 3.0)), 4)
    failing_df = spark.range(2).selectExpr(
        "'a' AS key", "if(id = 0, 4D, raise_error('lost')) amount"
    )
    with pytest.raises(Exception, match="lost"):
        keyed_table.upsert(failing_df, 6)
    assert_rows_equal(keyed_table.read(), [("a", 1.0)])
    assert keyed_table.upsert(make_pairs_df(spark, ("a", 6.0)), 6)
    assert_rows_equal(keyed_table.read(), [("a", 6.0)])


def test_upsert_path_lookups_do_not_grow_with_version_count(
    spark, tmp_path, monkeypatch
):
    def count_path_lookups(n_versions: int) -> int:
        keyed_table = VersionedKeyedTable(
            spark, f"{tmp_path}/{n_versions}", PAIRS_SCHEMA, ["key"]
        )
        keyed_table.upsert(make_pairs_df(spark, ("a", 1.0)), 0)
        (first_commit,) = Path(keyed_table.path).glob("_ledger/*.json")
        record = json.loads(first_commit.read_text())
        for version in range(1, n_versions):
            first_commit.with_stem(f"{version:012d}").write_text(
                json.dumps(record | {"version": version})
            )
        assert (keyed_table.version(), keyed_table.version(as_of=77)) == (
            n_versions - 1,
            77,
        )
        with monkeypatch.context() as patch:
            patch.setattr(storage, "_locate", locate_spy := Mock(wraps=storage._locate))
            keyed_table.upsert(make_pairs_df(spark, ("b", 2.0)), n_versions)
            assert_rows_equal(keyed_table.read(), [("a", 1.0), ("b", 2.0)])
        return locate_spy.call_count

    assert count_path_lookups(10_000) == count_path_lookups(100)


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path):
    keyed_table = VersionedKeyedTable(
        spark, str(tmp_path), PAIRS_SCHEMA, ["key"], max_layers=3
    )
    keyed_table.upsert(
        spark.range(50_000).selectExpr("string(id) AS key", "1D AS amount"), 0
    )
    for version in range(1, 8):
        keyed_table.upsert(make_pairs_df(spark, (str(version), 2.0)), version)
    assert set(keyed_table.changes(0).inputFiles()) < set(
        keyed_table.read().inputFiles()
    )
    assert_rows_equal(
        keyed_table.read().groupBy("amount").count(), [(1.0, 49_993), (2.0, 7)]
    )
