"""Test journaled in-place folder updates. All files are synthetic and all failures are simulated."""

import pytest
from pyarrow import fs

from mastline import HeightCleaning, InputError
from mastline.sources.journal import (
    Journal,
    StagedOutput,
    _link_or_copy,
    recover_folder,
    undo_change,
)
from mastline.sources.listing import list_files
from tests.builders import (
    read_file_bytes,
    dying_before,
    machine,
    write_bytes,
)
from tests.compare import column, records

# Scaling twice with these bounds would give a quarter of the height instead of half.
HALF_SCALE_CLEANING = HeightCleaning("scale", max_height=4, source_min=0, source_max=8)


def publish_one_file(folder):
    """Simulate a partial publish by moving only the first staged file into place."""
    (staging_dir,) = folder.glob("_journal/*/new")
    staged_file = min(staging_dir.rglob("*.csv"))
    staged_file.replace(folder / staged_file.relative_to(staging_dir))


def run_doubling_job(spark, folder, before_commit=lambda: None):
    """Run a journaled job that repeats each file's content twice, and return the change number."""

    def stage(staging_dir):
        listing = list_files(spark, str(folder))
        write_bytes(
            folder / staging_dir.removeprefix("file:"),
            {name: 2 * data for name, data in read_file_bytes(folder).items()},
        )
        before_commit()
        return StagedOutput(spark.range(1), listing.files)

    with Journal(spark, str(folder)).change("doubling", stage) as change:
        return change.number


@pytest.mark.parametrize(
    ("marker", "found"),
    [("committed", b"x"), ("published", b"xx"), ("finished", b"xx")],
)
def test_job_applies_exactly_once_after_failure_at_any_step(
    spark, tmp_path, marker, found
):
    write_bytes(tmp_path, {"a": b"x", "_b": b"x"})
    with dying_before(marker):
        run_doubling_job(spark, tmp_path)
    assert read_file_bytes(tmp_path) == {"a": found, "_b": found}
    assert run_doubling_job(spark, tmp_path) == 1
    assert read_file_bytes(tmp_path) == {"a": b"xx", "_b": b"xx"}


def test_recovery_completes_pending_change_and_numbering_continues(spark, tmp_path):
    write_bytes(tmp_path, {"a": b"x"})
    assert recover_folder(spark, str(tmp_path)) == {}
    with dying_before("published"):
        run_doubling_job(spark, tmp_path)
    assert recover_folder(spark, str(tmp_path)) == {"change": 1, "job": "doubling"}
    assert [run_doubling_job(spark, tmp_path) for _ in range(3)] == [2, 3, 4]
    assert read_file_bytes(tmp_path) == {"a": b"x" * 16}


def test_concurrently_modified_file_is_not_overwritten(spark, tmp_path):
    write_bytes(tmp_path, {"a": b"x", "b": b"x"})
    with pytest.raises(InputError, match="such as b, changed"):
        run_doubling_job(
            spark, tmp_path, lambda: write_bytes(tmp_path, {"b": b"x and more"})
        )
    assert read_file_bytes(tmp_path) == {"a": b"xx", "b": b"x and more"}


def test_only_first_concurrent_commit_succeeds(spark, tmp_path):
    write_bytes(tmp_path, {"a": b"x"})
    with pytest.raises(FileExistsError):
        run_doubling_job(spark, tmp_path, lambda: run_doubling_job(spark, tmp_path))
    assert read_file_bytes(tmp_path) == {"a": b"xx"}


def test_interrupted_undo_is_recovered_and_second_undo_reapplies_change(
    spark, tmp_path
):
    folder = write_bytes(tmp_path, {"a": b"x"})
    with pytest.raises(InputError, match="never been changed"):
        undo_change(spark, folder)
    run_doubling_job(spark, tmp_path)
    with dying_before("published"):
        undo_change(spark, folder)
    for expected in (b"x", b"xx"):
        undo_change(spark, folder)
        assert read_file_bytes(tmp_path) == {"a": expected}


def test_undo_is_rejected_after_external_modification(spark, tmp_path):
    folder = write_bytes(tmp_path, {"a": b"x", "b": b"x"})
    run_doubling_job(spark, tmp_path)
    write_bytes(tmp_path, {"b": b"xy"})
    with pytest.raises(InputError, match="b is not as the newest change left it"):
        undo_change(spark, folder)
    assert read_file_bytes(tmp_path) == {"a": b"xx", "b": b"xy"}


def test_backup_is_copied_without_hard_links_and_never_overwritten(tmp_path):
    filesystem = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    for data in (b"old", b"new"):
        write_bytes(tmp_path, {"folder/a": data})
        _link_or_copy(filesystem, "folder/a", "journal/kept/a", "journal")
    assert read_file_bytes(tmp_path / "journal/kept") == {"a": b"old"}
