"""States of a loop: readable while needed, deleted afterwards."""

from __future__ import annotations

from pathlib import Path

from tidepool.operators.iteration import SavedStates


def test_only_kept_states_stay_on_disk_and_none_after_the_end(spark):
    states = SavedStates(spark, keep=2)
    saved = [states.save(spark.range(n).repartition(2, "id")) for n in range(1, 5)]
    folder = Path(states.folder.removeprefix("file:"))
    assert sorted(p.name for p in folder.iterdir() if p.is_dir()) == ["000002", "000003"]
    assert [s.count() for s in saved[2:]] == [3, 4]
    result = states.finish(saved[3])
    assert not folder.exists()
    assert result.count() == 4


def test_shuffle_setting_is_put_back(spark):
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    SavedStates(spark).save(spark.range(3))
    assert spark.conf.get(name) == before
