from pathlib import Path
from types import SimpleNamespace

import pytest

from demand_signals.operators.quality import DuplicateKeyError, require_unique
from demand_signals.sources.files import Location
from demand_signals.sources.keyed_table import KeyedTable
from demand_signals.sources.schemas import LONG, TEXT, schema_of
from demand_signals.sources.scratch import checkpoint, scratch_folder, scratch_root
from demand_signals.sources.versions import VersionedFolder, superseded_folders
from demand_signals.sources.warehouse import Dataset, Warehouse
from tests.support import assert_rows

KEY_VALUE_SCHEMA = "key bigint, value string"


@pytest.fixture
def keyed(spark, tmp_path) -> KeyedTable:
    return KeyedTable(
        Location(spark, str(tmp_path)),
        ["key"],
        schema_of(key=LONG, value=TEXT),
        max_batches=3,
    )


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_table_write_read_round_trip(spark, table, tmp_path, file_format):
    rows = [(1, "crème, 🌿"), (2, None), (2, None)]
    datasets = {"zone/pairs": Dataset(file_format, schema_of(key=LONG, value=TEXT))}
    Warehouse(spark, str(tmp_path), datasets=datasets).write(
        "zone/pairs", table(KEY_VALUE_SCHEMA, *rows)
    )
    assert_rows(
        Warehouse(spark, str(tmp_path), datasets=datasets).read("zone/pairs"), rows
    )


def test_failed_validation_keeps_previous_table_version(spark, table, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.write("pairs", table(KEY_VALUE_SCHEMA, (1, "old")))
    with pytest.raises(DuplicateKeyError):
        warehouse.write(
            "pairs",
            table(KEY_VALUE_SCHEMA, (1, "a"), (1, "b")),
            check=lambda df: require_unique(df, ["key"]),
        )
    assert_rows(warehouse.read("pairs"), [(1, "old")])
    assert not list(superseded_folders(warehouse.root))

    warehouse.write("pairs", table(KEY_VALUE_SCHEMA, (1, "new")))
    assert [
        Path(folder.path).name for folder in superseded_folders(warehouse.root)
    ] == ["000002-full", "000001-full"]


def test_published_marker_is_written_only_after_log_commit(
    spark, tmp_path, monkeypatch
):
    output = VersionedFolder(Location(spark, str(tmp_path)))
    write_text = Location.write_text

    def fail_on_log_write(file: Location, text: str) -> None:
        if "/_log/" in file.path:
            raise OSError("stopped")
        write_text(file, text)

    output.publish(lambda folder: (folder / "rows").write_text("old"))
    monkeypatch.setattr(Location, "write_text", fail_on_log_write)
    with pytest.raises(OSError, match="stopped"):
        output.publish(lambda folder: (folder / "rows").write_text("new"))
    assert [marker.parent.name for marker in tmp_path.glob("*/_PUBLISHED")] == [
        output.current().folder.name
    ]


def test_upsert_replaces_all_rows_with_matching_key(keyed, table):
    assert_rows(keyed.read(), [])
    keyed.replace(table(KEY_VALUE_SCHEMA, (1, "a"), (1, "b"), (2, "c"), (2, "c")))
    keyed.upsert(table(KEY_VALUE_SCHEMA, (1, "d"), (3, "e")))
    keyed.upsert(table(KEY_VALUE_SCHEMA, (3, None)))
    assert_rows(keyed.read(), [(1, "d"), (2, "c"), (2, "c"), (3, None)])
    assert_rows(keyed.read(version=2), [(1, "d"), (2, "c"), (2, "c"), (3, "e")])
    assert_rows(keyed.changes_since(2), [(3, None)])


def test_replayed_batches_are_skipped_before_and_after_compaction(
    spark, keyed, table, tmp_path
):
    for batch_id in range(3):
        keyed.upsert(
            table(KEY_VALUE_SCHEMA, (batch_id % 2, f"batch {batch_id}")), batch_id
        )
        keyed.upsert(table(KEY_VALUE_SCHEMA, (9, "replayed")), batch_id)
    assert_rows(keyed.read(), [(0, "batch 2"), (1, "batch 1")])
    assert len(list(superseded_folders(Location(spark, str(tmp_path))))) == 3
    assert keyed.changes_since(1) is None


def test_upsert_filesystem_calls_do_not_grow_with_version_history(
    spark, table, tmp_path, monkeypatch
):
    def count_filesystem_calls(num_versions: int) -> int:
        root = Location(spark, str(tmp_path / str(num_versions)))
        keyed = KeyedTable(root, ["key"], schema_of(key=LONG, value=TEXT))
        versions = VersionedFolder(root)
        calls = []
        for _ in range(num_versions):
            versions.publish(lambda folder: None)
        keyed.upsert(table(KEY_VALUE_SCHEMA, (1, "a")))
        with monkeypatch.context() as patch:
            resolve = Location._resolve
            patch.setattr(
                Location,
                "_resolve",
                lambda location: calls.append(location) or resolve(location),
            )
            patch.delattr(Location, "subfolders")
            keyed.upsert(table(KEY_VALUE_SCHEMA, (1, "b")))
        return len(calls)

    assert count_filesystem_calls(2) == count_filesystem_calls(70) < 12


def test_truncated_log_entry_is_ignored(spark, table, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.write("pairs", table(KEY_VALUE_SCHEMA, (1, "old")))
    # Deliberately truncate the log entry to simulate a crash mid-write.
    (warehouse.root / "pairs/_log/000002.json").write_text('["0000')
    assert_rows(warehouse.read("pairs"), [(1, "old")])
    warehouse.write("pairs", table(KEY_VALUE_SCHEMA, (1, "new")))
    assert_rows(warehouse.read("pairs"), [(1, "new")])


def test_temporary_subfolder_is_deleted_on_error_and_siblings_are_preserved(
    spark, tmp_path
):
    root = Location(spark, str(tmp_path))
    (root / "theirs.txt").write_text("stays")
    with pytest.raises(OSError, match="stopped"), root.temporary_subfolder(
        "work"
    ) as folder:
        (folder / "ours.txt").write_text("goes")
        raise OSError("stopped")
    assert root.subfolders() == [] and (root / "theirs.txt").read_text() == "stays"


def test_scratch_files_use_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    assert checkpoint(spark.range(3)).count() == 3
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) > existing_checkpoints
    assert scratch_folder(spark, "test").path.startswith(checkpoint_dir)


def test_scratch_root_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(SimpleNamespace(sparkContext=context, conf={}))
