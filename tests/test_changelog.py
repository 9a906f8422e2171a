"""The change log of keyed streaming results: compaction changes what is read, not the result."""

import os

import pytest

from roadlens.streaming import changelog

SCHEMA = "area string, n bigint"


@pytest.mark.parametrize("compact_every", [1, 3, 100])
def test_current_values_do_not_depend_on_compaction(spark, scratch, compact_every):
    write = changelog.write_changes(scratch, ["area"], compact_every)
    want = {}
    for batch_id in range(8):
        changed = {area: batch_id * 10 for n, area in enumerate([None, "A", "B", "C", "D"]) if batch_id % (n + 1) == 0}
        want |= changed
        batch = spark.createDataFrame(list(changed.items()), SCHEMA)
        write(batch, batch_id)
        write(batch, batch_id)  # replayed after a restart
    # A compaction that died while writing has no commit marker.
    os.makedirs(f"{scratch}/through=000000000007-zzzzzzzz")
    changes = changelog.read_changes(spark, scratch, batch.schema)
    assert {r["area"]: r["n"] for r in changelog.current(changes, ["area"]).collect()} == want
    read = {path.split("/")[-2].split("-")[0] for path in changes.inputFiles()}
    assert len(read) == {1: 1, 3: 3, 100: 8}[compact_every]


def test_log_without_keys_keeps_every_row(spark, scratch):
    write = changelog.write_changes(scratch, compact_every=1)
    for batch_id in range(3):
        write(spark.createDataFrame([("A", 1)], SCHEMA), batch_id)
    assert changelog.read_changes(spark, scratch, spark.createDataFrame([], SCHEMA).schema).count() == 3
