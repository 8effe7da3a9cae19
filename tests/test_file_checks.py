"""Readable rows of files: damage gives 0, and a failed read says nothing about the file, so it raises."""

from __future__ import annotations

import io

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reviewlens import jobs
from reviewlens.plans import runs
from reviewlens.sources.file_checks import ReadFailed, _decoded_rows


def parquet_bytes() -> bytes:
    out = io.BytesIO()
    pq.write_table(pa.table({"a": range(50_000), "b": [f"x{i}" for i in range(50_000)]}), out)
    return out.getvalue()


class Dropping(io.BytesIO):
    """A file whose connection drops when its first part is read."""

    def read(self, size=-1):
        if self.tell() < 1000:
            raise OSError("connection reset")
        return super().read(size)


def test_damage_and_failed_reads_differ():
    good = parquet_bytes()
    # Deliberately corrupted pages between intact marks.
    damaged = good[:200] + bytes(5000) + good[5200:]
    assert _decoded_rows(io.BytesIO(good), ["a", "b"]) == 50_000
    assert _decoded_rows(io.BytesIO(damaged), ["a", "b"]) == 0
    with pytest.raises(ReadFailed):
        _decoded_rows(Dropping(good), ["a", "b"])


def test_a_failing_refresh_keeps_the_table_before(spark, sf001, scratch, monkeypatch):
    target = f"{scratch}/reviews"
    before = jobs.refresh_review_table(spark, sf001, target).count()

    def fail(*_):
        raise RuntimeError("made-up failure")

    monkeypatch.setattr(runs.quality, "dedupe_reviews", fail)
    with pytest.raises(RuntimeError):
        jobs.refresh_review_table(spark, sf001, target)
    assert spark.read.parquet(target).count() == before > 0
