"""Applying a batch of insert, update and delete changes to a table, as if one at a time in order.

For one key, an ``I`` is accepted when the key is absent, ``U`` and ``D`` when it is present. Whether the key
is present before a change needs no loop: after any ``I`` (accepted or not) the key is present, after any ``D``
it is absent, and ``U`` changes nothing. So presence before a change is "the last earlier I or D was an I", or
the key's presence in the table when there is none: one running ``last(..., ignorenulls)`` per key. The last
accepted change of a key decides its final row. The table itself is never shuffled for the merge: only the keys
that appear in the batch are looked up, and untouched rows pass through an anti join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aulaspark.operators.ordering import latest_per_key
from aulaspark.session import checkpoint_root

INSERT, UPDATE, DELETE = "I", "U", "D"
ACTIONS = (INSERT, UPDATE, DELETE)


def materialize(batch: DataFrame) -> DataFrame:
    """Fixes a change batch (or its decisions) in the checkpoint folder and cuts its lineage.

    A batch is read several times while it is decided (keys touched, runs, decisions, rejects); without this each
    read would plan and run the parsing, validation and lookups again. Runs one job; the batch, not the table.
    """
    checkpoint_root(batch.sparkSession)
    return batch.checkpoint(eager=True)


def named_by(table: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of ``table`` whose ``keys`` appear in ``batch``: a semi join against the batch's distinct keys, so
    a large table is scanned and filtered (the small key set is broadcast) rather than shuffled."""
    return table.join(batch.select(*keys).where(F.col(keys[0]).isNotNull()).distinct(), keys, "left_semi")


@dataclass
class MergeOutcome:
    """The table after the batch, and every input change with ``accepted`` and a ``reason`` when not."""

    table: DataFrame
    decisions: DataFrame


def decide_in_order(changes: DataFrame, present_keys: DataFrame, keys: list[str], order: list[str],
                    action: str = "action", bucket: Column | None = None) -> DataFrame:
    """Adds ``present_before``, ``accepted`` and ``reason`` to valid changes, applying them per key in ``order``.

    ``present_keys`` lists the keys present in the table before the batch; ``order`` names the columns that sort
    the changes ascending and must end with a unique one. ``bucket`` (a column that never decreases along
    ``order``, such as the hour a request arrived) splits one key's changes into runs processed in parallel: each
    run starts from the last insert or delete of the earlier runs, found from one summary row per run. Without it
    all changes of a key go through one window task.
    """
    touched = changes.select(*keys).distinct()
    initially = present_keys.join(touched, keys, "left_semi").distinct().withColumn("__initial", F.lit(True))
    flips = F.col(action).isin(INSERT, DELETE)
    part = list(keys)
    carry = F.lit(None).cast("string")
    if bucket is not None:
        changes = changes.withColumn("__b", bucket)
        part = keys + ["__b"]
        runs = changes.groupBy(*part).agg(
            F.max_by(F.col(action), F.when(flips, F.struct(*order))).alias("__run_last")
        )
        earlier = Window.partitionBy(*keys).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
        runs = runs.select(*part, F.last("__run_last", ignorenulls=True).over(earlier).alias("__carry"))
        changes = changes.join(runs, part)
        carry = F.col("__carry")
    w = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    last_io = F.last(F.when(flips, F.col(action)), ignorenulls=True).over(w)
    state = F.coalesce(last_io, carry)
    flagged = (
        changes.join(initially, keys, "left")
        .withColumn("present_before", F.coalesce(state == F.lit(INSERT), F.col("__initial"), F.lit(False)))
        .drop("__initial", "__carry", "__b")
    )
    accepted = F.when(F.col(action) == INSERT, ~F.col("present_before")).otherwise(F.col("present_before"))
    reason = (
        F.when(F.col("accepted"), F.lit(None).cast("string"))
        .when(F.col(action) == INSERT, F.lit("key already exists"))
        .otherwise(F.lit("key does not exist"))
    )
    return flagged.withColumn("accepted", accepted).withColumn("reason", reason)


def last_accepted(decisions: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The last accepted change of each key, as an aggregate (combined map-side, so a hot key is no one task)."""
    return latest_per_key(decisions.where("accepted"), keys, order)


def merge_in_order(table: DataFrame, changes: DataFrame, keys: list[str], order: list[str],
                   row: list[Column], action: str = "action", bucket: Column | None = None) -> MergeOutcome:
    """Applies valid ``changes`` to ``table`` one at a time per key in ``order`` (see ``decide_in_order``).

    ``row`` builds a table row (all of the table's columns, by name) from a change row; it is used for the
    accepted ``I`` and ``U`` that end up last for their key.
    """
    decisions = materialize(decide_in_order(materialize(changes), table.select(*keys), keys, order, action, bucket))
    final = last_accepted(decisions, keys, order)
    survivors = final.where(F.col(action) != DELETE).select(*row)
    kept = table.join(final.select(*keys), keys, "left_anti")
    return MergeOutcome(kept.unionByName(survivors).select(*table.columns), decisions)
