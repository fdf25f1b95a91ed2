"""Tests for the batching that bounds per-task memory when writing and listing files."""

from velotally.sources import task_files
from velotally.sources.files import Folder


def test_write_files_limits_batch_size_in_bytes(spark, tmp_path, monkeypatch):
    def read_contents_with_size_limit(batch):
        if batch.nbytes > 4 << 20:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return (content.as_py() for content in batch["content"])

    monkeypatch.setattr(task_files, "contents", read_contents_with_size_limit)
    files_df = spark.range(40, numPartitions=1).selectExpr(
        "string(id) AS name", "repeat('x', 250000) AS content"
    )
    task_files.write_files(files_df, Folder(spark, str(tmp_path)).uri)
    assert [path.stat().st_size for path in tmp_path.iterdir()] == [250_000] * 40


def test_list_files_returns_all_entries_across_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(task_files, "_BATCH_ENTRIES", 3)
    (tmp_path / "below").mkdir()
    for size in range(10):
        (tmp_path / "below" / str(size)).write_bytes(b"x" * size)
    entries = task_files.list_files(spark, str(tmp_path)).collect()
    assert sorted(entry.length for entry in entries) == list(range(10))
