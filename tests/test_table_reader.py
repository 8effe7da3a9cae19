"""Reading folders and patterns, and auditing files that are damaged inside."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reviewlens.sources.files import audit_parquet_readable, audit_parquet_signatures
from reviewlens.sources.parquet import scan_parquet


def test_new_column_in_a_nested_file_is_found(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/t/month=1")
    assert scan_parquet(spark, f"{scratch}/t").columns == ["id", "month"]
    spark.range(3).selectExpr("id", "id * 2 as twice").write.mode("overwrite").parquet(f"{scratch}/t/month=1")
    assert scan_parquet(spark, f"{scratch}/t").columns == ["id", "twice", "month"]


def test_path_pattern(spark, scratch):
    for i in range(3):
        pq.write_table(pa.table({"id": [i]}), f"{scratch}/part{i}.parquet")
    assert scan_parquet(spark, f"{scratch}/part[01].parquet").count() == 2


def test_damaged_pages_count_as_unreadable(spark, scratch):
    table = pa.table({"id": list(range(50_000)), "text": [f"row {i}" for i in range(50_000)]})
    for name in ("good", "bad"):
        pq.write_table(table, f"{scratch}/{name}.parquet")
    with open(f"{scratch}/bad.parquet", "r+b") as f:
        f.seek(1000)
        f.write(b"\x07" * 150_000)
    paths = [f"{scratch}/good.parquet", f"{scratch}/bad.parquet", f"{scratch}/none.parquet"]
    schema = spark.read.parquet(paths[0]).schema
    rows = audit_parquet_readable(spark, paths, schema).collect()
    assert {r.file_name.rsplit("/", 1)[1]: r.n_readable_rows for r in rows} == {
        "good.parquet": 50_000, "bad.parquet": 0, "none.parquet": 0,
    }


def test_unknown_address_type_raises(spark):
    with pytest.raises(Exception, match="nosuch"):
        audit_parquet_signatures(spark, ["nosuch://bucket/file.parquet"]).collect()
