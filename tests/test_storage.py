import mmap
import platform
import sys
from pathlib import Path

import pytest

from fitgauge import Experiment, FittedModel, ResultStore
from fitgauge.sources import files, versioned
from fitgauge.sources.scratch import Scratch
from fitgauge.sources.small import small_frame
from fitgauge.sources.versioned import VersionedTable
from tests.support import collect_by_key

SCHEMA = "key int, value string"


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: VersionedTable(spark, str(tmp_path), SCHEMA, ["key"])


def test_upserts_apply_in_order_and_ignore_replays(spark, open_table):
    assert open_table().read().collect() == []
    open_table().upsert(small_frame(spark, SCHEMA, [(1, "a"), (None, "b")]), 0)
    open_table().upsert(small_frame(spark, SCHEMA, [(None, None), (2, "c")]), 1)
    open_table().upsert(small_frame(spark, SCHEMA, [(2, "replayed")]), 1)
    assert collect_by_key(open_table().read()) == {1: "a", None: None, 2: "c"}


def test_interrupted_write_is_not_visible_to_readers(spark, open_table):
    open_table().replace(small_frame(spark, SCHEMA, [(1, "old")]))
    with pytest.raises(KeyboardInterrupt), open_table().folder.writing(1) as path:
        small_frame(spark, SCHEMA, [(1, "half")]).write.parquet(path)
        raise KeyboardInterrupt
    assert collect_by_key(open_table().read()) == {1: "old"}
    open_table().replace(small_frame(spark, SCHEMA, [(2, "new")]))
    assert collect_by_key(open_table().read()) == {2: "new"}


def test_compaction_preserves_rows_and_files_from_other_writers(
    spark, open_table, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MIN_CHANGE_SETS_TO_COMPACT", 2)
    open_table().upsert(small_frame(spark, SCHEMA, [(9, "earlier run")]))
    existing_paths = set(tmp_path.iterdir())
    table = open_table()
    for i in range(7):
        table.upsert(small_frame(spark, SCHEMA, [(i % 3, str(i))]))
    assert collect_by_key(table.read()) == {0: "6", 1: "4", 2: "5", 9: "earlier run"}
    assert [commit.kind for commit in table.folder.commits()] == ["full", "changes"]
    assert (
        existing_paths < set(tmp_path.iterdir()) and len(list(tmp_path.iterdir())) == 6
    )


def test_loading_missing_model_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        FittedModel.load(spark, str(tmp_path))


def test_work_folders_are_unique_and_under_shared_folder(spark):
    first, second = (files.new_work_folder(spark, "job") for _ in range(2))
    assert first != second and first.startswith(files.get_shared_folder(spark))


def test_scratch_cleans_up_on_exit_and_preserves_session_state(spark):
    original_conf = spark.conf.getAll
    cached_df = spark.range(5).persist()
    with Scratch(spark) as scratch:
        folder = Path(scratch.new_path()).parent
        assert scratch.store(cached_df).count() == 5 and any(folder.iterdir())
    assert not folder.exists() and spark.conf.getAll == original_conf
    assert cached_df.storageLevel.useMemory
    cached_df.unpersist()


def resident_fraction(spark, addresses):
    """Return the fraction of JVM ``addresses`` whose page is resident in RAM (pagemap bit 63)."""
    present = 0
    with open(
        f"/proc/{spark.sparkContext._gateway.proc.pid}/pagemap", "rb", buffering=0
    ) as pages:
        for address in addresses:
            pages.seek(address // mmap.PAGESIZE * 8)
            present += int.from_bytes(pages.read(8), sys.byteorder) >> 63
    return present / len(addresses)


@pytest.fixture
def freed_addresses(spark):
    """Yield addresses in written and freed off-heap blocks, interleaved with live allocations."""
    native = spark._jvm.org.apache.spark.unsafe.Platform
    block_size = 96 * 1024
    blocks = sorted(native.allocateMemory(block_size) for _ in range(1000))
    for block in blocks[::2]:
        native.putLong(None, block + block_size // 2, 1)
        native.freeMemory(block)
    yield [block + block_size // 2 for block in blocks[::2]]
    for block in blocks[1::2]:
        native.freeMemory(block)


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="only glibc's heap can be trimmed"
)
def test_scratch_store_trims_native_heap_on_cluster(
    spark, freed_addresses, monkeypatch
):
    monkeypatch.setattr(files, "is_single_machine", lambda _: False)
    assert resident_fraction(spark, freed_addresses) > 0.9
    with Scratch(spark) as scratch:
        stored_df = scratch.store(spark.range(5))
        assert resident_fraction(spark, freed_addresses) < 0.5
        assert stored_df.count() == 5


def test_scratch_store_succeeds_when_heap_trim_is_unsupported(spark, monkeypatch):
    monkeypatch.setattr(files, "is_single_machine", lambda _: False)
    monkeypatch.setattr("fitgauge.sources.scratch.TRIM_COMMAND", "noSuchCommand")
    with Scratch(spark) as scratch:
        assert scratch.store(spark.range(5)).count() == 5


def test_experiment_interrupted_after_model_save_is_rerun(spark, tmp_path, monkeypatch):
    tables = {"t": small_frame(spark, "col_0 int, label int", [(1, 2), (2, 3), (3, 7)])}
    names = "a", "b/c"
    experiments = [
        Experiment(name, "regression", "linear", "t", features=1) for name in names
    ]
    store = ResultStore(spark, str(tmp_path))
    assert store.run(tables, experiments, stop_after=1) == ["a"]

    def raise_storage_error(*_):
        raise OSError("storage went away")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(VersionedTable, "upsert", raise_storage_error)
        store.run(tables, experiments)
    assert store.run(tables, experiments) == ["b/c"]
    assert store.run(tables, experiments) == []
    runs = store.results().where("metric = 'rmse'").select("experiment", "run_number")
    assert collect_by_key(runs) == {"a": 1, "b/c": 2}
    assert store.load_model("b/c").n_rows == 3
