"""The ordered merge equals applying the changes one at a time, for every short sequence of actions."""

from __future__ import annotations

import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aulaspark.operators.changes import merge_in_order


def serial(initial: dict, changes: list[tuple]) -> tuple[dict, list[bool]]:
    state, accepted_flags = dict(initial), []
    for seq, key, action, value in sorted(changes):
        present = key in state
        ok = (not present) if action == "I" else present
        accepted_flags.append(ok)
        if ok:
            if action == "D":
                del state[key]
            else:
                state[key] = value
    return state, accepted_flags


def run(spark, initial: dict, changes: list[tuple], bucket_width: int | None = None):
    table = spark.createDataFrame([(k, v) for k, v in initial.items()], "k bigint, v string")
    batch = spark.createDataFrame(changes, "seq bigint, k bigint, action string, v string")
    from pyspark.sql import functions as F

    bucket = None if bucket_width is None else F.floor(F.col("seq") / bucket_width)
    out = merge_in_order(table, batch, ["k"], ["seq"], [F.col("k"), F.col("v")], bucket=bucket)
    state = {r.k: r.v for r in out.table.collect()}
    accepted_flags = [r.accepted for r in out.decisions.orderBy("seq").collect()]
    return state, accepted_flags


@pytest.mark.parametrize("bucket_width", [None, 1, 2, 3])
def test_every_sequence_of_up_to_four_actions(spark, bucket_width):
    cases = []
    for n in range(1, 5):
        for actions in itertools.product("IUD", repeat=n):
            for present in (False, True):
                cases.append((present, actions))
    # One key per case, all cases in one batch.
    initial, changes = {}, []
    for key, (present, actions) in enumerate(cases):
        if present:
            initial[key] = "old"
        for i, a in enumerate(actions):
            changes.append((key * 10 + i, key, a, f"{a}{i}"))
    state, accepted_flags = run(spark, initial, changes, bucket_width)
    want_state, want_accepted = serial(initial, changes)
    assert state == want_state
    assert accepted_flags == want_accepted


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.sampled_from("IUD")), min_size=1, max_size=12),
       st.sets(st.integers(0, 3)), st.sampled_from([None, 1, 2, 5]))
def test_random_batches(spark, steps, present, bucket_width):
    initial = {k: "old" for k in present}
    changes = [(i, k, a, f"v{i}") for i, (k, a) in enumerate(steps)]
    assert run(spark, initial, changes, bucket_width) == serial(initial, changes)
