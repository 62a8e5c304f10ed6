"""Merge batches into a keyed target table, newest or best row winning.

The target keeps the lineage columns (source_file, source_row) of each held
row, so a merge is the survivor of the held rows and the batch rows under one
total order.  That makes a merge idempotent (merging a batch again changes
nothing) and independent of how rows are split into batches.

There are two layouts, both committed through the ``TableStore``:

- ``merge_into`` keeps the target in buckets by the hash of its key, one row per
  key.  A merge reads and rewrites only the buckets that hold a key of the batch.
- ``merge_batch`` keeps it in runs: a merge writes the batch's survivors and
  nothing else, and ``read_merged`` takes the best row per key of all runs.  Runs
  are merged many at a time, so a long history of batches, each with keys of
  every bucket, writes a row a few times and not once for each later batch.  The
  commit records every batch merged so far, so a restarted replay merges exactly
  those that are missing, late ones with lower names included.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarbook.operators.clean import keep_first
from cellarbook.sources.store import TableStore

#: Buckets of a new target.  A batch of fewer keys leaves the rest untouched, so
#: large tables want many: about one for each gigabyte.
BUCKETS = 32

#: Runs of one tier that become one run of the next.
RUNS = 64


def merge_rows(held: DataFrame | None, batch: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Survivors per key of the held rows and the incoming batch.

    Only keys present in the batch are ranked again (the batch's best row
    against the held one); the held rows of other keys pass through an
    anti-join unchanged, so a merge never re-sorts the whole target.
    """
    keys = list(keys)
    incoming = keep_first(batch, keys, order)
    if held is None:
        return incoming
    touched = incoming.select(*keys)
    contenders = held.join(touched, keys, "left_semi").unionByName(incoming)
    winners = keep_first(contenders, keys, order)
    return held.join(touched, keys, "left_anti").unionByName(winners)


def merge_into(
    store: TableStore,
    name: str,
    batch: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    run_tag: str,
    buckets: int = BUCKETS,
) -> None:
    """Merge ``batch`` into the target ``name``, rewriting only the buckets of its keys.

    A target keeps the number of buckets it began with: it is part of the
    bucket's name.  One that was stored whole is bucketed by its first merge.
    """
    held = store.latest(name)
    if held is not None and held.parts:
        buckets = int(next(iter(held.parts)).rpartition("-")[2])
    bucket = F.concat_ws("-", F.pmod(F.xxhash64(*keys), F.lit(buckets)), F.lit(buckets))
    if held is None or held.parts is None:
        rows = None if held is None else store.read(name)
    else:
        touched = [f"bucket={r[0]}" for r in batch.select(bucket).distinct().collect()]
        rows = store.read_parts(name, held, touched)
    store.replace_parts(name, merge_rows(rows, batch, keys, order).withColumn("bucket", bucket), "bucket", run_tag)


def merge_batch(
    store: TableStore,
    name: str,
    batch: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    batch_name: str,
    runs: int = RUNS,
) -> None:
    """Merge ``batch`` into the target ``name`` as a new run and record it as merged.

    The last of ``runs`` runs of a tier takes up the others and moves to the next tier.
    """
    merged = merged_batches(store, name) | {batch_name}
    held = store.latest(name)
    tier, full = 0, []
    if held is not None and held.parts is None:
        batch = store.read(name).unionByName(batch)
    elif held is not None:
        while len(same := [part for part in held.parts if part.startswith(f"tier-{tier}-")]) >= runs - 1:
            tier, full = tier + 1, full + same
        if full:
            batch = store.read_parts(name, held, full).unionByName(batch)
    part = f"tier-{tier}-{uuid.uuid4().hex[:12]}"
    store.add_part(name, keep_first(batch, keys, order), part, json.dumps(sorted(merged)), instead_of=full)


def read_merged(store: TableStore, name: str, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The best row per key of all runs of the target ``name``."""
    return keep_first(store.read(name), keys, order)


def merged_batches(store: TableStore, name: str) -> set[str]:
    """Names of the batches that the target ``name`` holds."""
    commit = store.latest(name)
    return set(json.loads(commit.run_tag)) if commit is not None and commit.run_tag else set()


def replay_batches(
    store: TableStore,
    name: str,
    rows: DataFrame,
    batch_column: str,
    prepare: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    order: Sequence[Column],
    stop_after: int | None = None,
) -> DataFrame:
    """Merge ``rows`` batch by batch in ascending ``batch_column`` order.

    Batches that the target already holds are skipped, so a stopped replay
    resumes where it ended and a late batch is merged whatever its name.
    Only the sorted distinct batch names travel to the driver.
    """
    names = [r[0] for r in rows.select(batch_column).distinct().orderBy(batch_column).collect()]
    done = merged_batches(store, name)
    merged = 0
    for b in names:
        if b in done:
            continue
        merge_batch(store, name, prepare(rows.where(F.col(batch_column) == F.lit(b))), keys, order, b)
        merged += 1
        if stop_after is not None and merged >= stop_after:
            raise InterruptedError(f"stopped after batch {b}")
    return read_merged(store, name, keys, order)
