"""Test that a stored table stays correct and cheap to open as commits accumulate."""

import pytest
from pyspark.sql.functions import col, lit

from tests.support.tables import assert_same_rows
from vacancylens.schemas import LONG, build_schema
from vacancylens.sources import filesystem, stored_table
from vacancylens.sources.stored_table import INDEX_FILE, StoredTable


@pytest.mark.parametrize("key", [[], ["id"]])
def test_compacts_small_commits_without_listing_history_or_rewriting_base(
    spark, tmp_path, monkeypatch, key
):
    monkeypatch.setattr(stored_table, "MIN_COMMITS_TO_COMPACT", 3)
    table = StoredTable(
        spark,
        str(tmp_path),
        build_schema(id=LONG, value=LONG),
        key,
        col("value") < 0 if key else None,
    )
    table.replace(spark.range(5_000).withColumn("value", lit(0)), 0)
    changes = [
        (version % 4, -1 if version == 4 else version) for version in range(1, 8)
    ]
    with monkeypatch.context() as patch:
        patch.delattr(filesystem, "finished_folders")
        for version, (id_, value) in enumerate(changes, start=1):
            table.add(
                spark.range(id_, id_ + 1, numPartitions=1).withColumn(
                    "value", lit(value)
                ),
                version,
            )
        files = table.read_all_versions().inputFiles()
    commit_dirs = {path.split("/")[-2] for path in files}
    assert "000000000-base" in commit_dirs and len(commit_dirs) <= 3

    rows = [*((id_, 0) for id_ in range(5_000)), *changes]
    assert_same_rows(
        table.read(),
        [row for row in dict(rows).items() if row[1] >= 0] if key else rows,
    )
    (tmp_path / INDEX_FILE).unlink()
    assert sorted(table.read_all_versions().inputFiles()) == sorted(files)
