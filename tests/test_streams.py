"""Streams over files that land out of order, stopped and restarted from their checkpoint,
end equal to the batch jobs over the whole table."""

from __future__ import annotations

import os

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from roamrank.streaming.batches import newest_batch, publish_batch
from roamrank.operators import bandit as B
from roamrank.sources.tables import SCHEMAS, Tables
from roamrank.streaming import feedback_reports as FR
from roamrank.streaming import feedback_state as FS


def _split(small, scratch, name, column):
    """Write the table as two files: the later half first, the earlier half later."""
    table = pq.read_table(os.path.join(small, f"{name}.parquet"))
    cut = pc.approximate_median(table[column]).as_py() if column == "step" else None
    if cut is None:
        values = sorted(table[column].to_pylist())
        cut = values[len(values) // 2]
    late = table.filter(pc.less(table[column], cut))
    first = table.filter(pc.greater_equal(table[column], cut))
    folder = os.path.join(scratch, name)
    os.makedirs(folder)
    return folder, first, late


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _assert_same(got, want, keys, values):
    g, w = _rows(got, keys + values), _rows(want, keys + values)
    assert [r[: len(keys)] for r in g] == [r[: len(keys)] for r in w]
    for a, b in zip(g, w):
        for x, y in zip(a[len(keys):], b[len(keys):]):
            assert (x is None and y is None) or x == pytest.approx(y, rel=1e-9, abs=1e-12)


def test_feedback_streams_survive_restart_and_late_files(spark, small, scratch):
    folder, first, late = _split(small, scratch, "feedback", "step")
    t = Tables(spark, small)
    arms = t.policy_arms
    pq.write_table(first, os.path.join(folder, "part-0.parquet"))
    FS.run_arm_state(spark, folder, arms, f"{scratch}/ck-state", f"{scratch}/state")
    FR.run_daily_windows(spark, folder, f"{scratch}/ck-daily", f"{scratch}/daily")
    FR.run_reward_blocks(spark, folder, arms, f"{scratch}/ck-blocks", f"{scratch}/blocks")
    pq.write_table(late, os.path.join(folder, "part-1.parquet"))  # the earlier steps land last
    FS.run_arm_state(spark, folder, arms, f"{scratch}/ck-state", f"{scratch}/state")
    FR.run_daily_windows(spark, folder, f"{scratch}/ck-daily", f"{scratch}/daily")
    FR.run_reward_blocks(spark, folder, arms, f"{scratch}/ck-blocks", f"{scratch}/blocks")

    want_state = B.sums_to_arrays(B.arm_sums(B.usable_events(t.feedback, arms)), arms)
    got_state = FS.arm_state(spark, f"{scratch}/state")
    assert _rows(got_state, ["arm", "n"]) == _rows(want_state, ["arm", "n"])
    for g, w in zip(_rows(got_state, ["arm", "b_vector"]), _rows(want_state, ["arm", "b_vector"])):
        assert g[1] == pytest.approx(w[1])

    _assert_same(
        newest_batch(spark, f"{scratch}/daily"),
        B.event_time_windows(t.feedback),
        ["day", "arm", "n", "n_reward"],
        ["reward", "baseline"],
    )
    want_blocks = B.reward_blocks(B.usable_events(t.feedback, arms))
    _assert_same(
        newest_batch(spark, f"{scratch}/blocks/blocks"),
        want_blocks,
        ["block", "first_step", "last_step"],
        ["reward", "baseline"],
    )


def test_readers_keep_the_last_complete_batch(spark, scratch):
    table = f"{scratch}/table"
    with pytest.raises(AnalysisException):
        newest_batch(spark, table)
    publish_batch(spark.range(3), table, 0)
    # what a crash in the middle of the next write leaves behind
    os.makedirs(f"{table}/batch_id=1/_temporary/0")
    assert newest_batch(spark, table).count() == 3


def test_unbroken_steps_are_one_range():
    none = np.zeros(0, dtype=np.int64)
    new, firsts, lasts = FS.add_steps(none, none, np.array([5, 3, 4, 9]))
    assert (sorted(new), firsts.tolist(), lasts.tolist()) == ([3, 4, 5, 9], [3, 9], [5, 9])
    new, firsts, lasts = FS.add_steps(firsts, lasts, np.array([9, 7, 4, 6, 8, 1]))
    assert (sorted(new), firsts.tolist(), lasts.tolist()) == ([1, 6, 7, 8], [1, 3], [1, 9])
    new, firsts, lasts = FS.add_steps(firsts, lasts, none)
    assert (len(new), firsts.tolist(), lasts.tolist()) == (0, [1, 3], [1, 9])
    assert [len(v) for v in FS.add_steps(none, none, none)] == [0, 0, 0]


def test_redelivered_events_count_once_in_the_arm_state(spark, scratch):
    arms = spark.createDataFrame([(0, "a"), (1, "b")], "arm int, name string")
    folder = os.path.join(scratch, "redelivered")
    # made-up events; the second file delivers half of the first again
    for steps in (range(0, 40), range(20, 60)):
        rows = [(s, None, 1, s % 3, [float(s % 5)] * B.D if s % 7 else None, 1.0 if s % 11 else None, 0.0) for s in steps]
        spark.createDataFrame(rows, SCHEMAS["feedback"]).coalesce(1).write.mode("append").parquet(folder)
        FS.run_arm_state(spark, folder, arms, f"{scratch}/ck-redelivered", f"{scratch}/redelivered-state")
    got = {r.arm: (r.n, r.b_vector[0]) for r in FS.arm_state(spark, f"{scratch}/redelivered-state").collect()}
    used = [s for s in range(60) if s % 7 and s % 11]
    assert got == {a: (sum(s % 3 == a for s in used), pytest.approx(sum(s % 5 for s in used if s % 3 == a))) for a in (0, 1)}


def test_arm_state_is_saved_with_more_partitions_than_arms(spark, small, scratch):
    # without the broadcast of small tables, a join may leave partitions of the sums unread
    settings = {"spark.sql.shuffle.partitions": "32", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        arms = Tables(spark, small).policy_arms
        FS.run_arm_state(spark, f"{small}/feedback.parquet", arms, f"{scratch}/checkpoint", f"{scratch}/state")
        assert FS.arm_state(spark, f"{scratch}/state").agg({"n": "sum"}).first()[0] > 0
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
