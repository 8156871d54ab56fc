"""Distributed sweeps between blocks of rows and the levels of their fixed effects.

The blocks stay cached on the executors. Each level has a small state, held in a shard. In a sweep, the
shards scatter values to the blocks that reference their levels, and the blocks return per-level partial sums.
Only level-sized arrays are shuffled, a skewed level with a third of all rows still receives just one sum per
block, and the driver collects only coefficient-sized totals.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Sequence
from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame

from footfall.estimation.sums import Sums, merge_sums
from footfall.runtime import (
    create_local_dataframe,
    scratch_tables,
    register_pickle_by_value,
)

# Target number of (block, level) pairs per shard.
LINKS_PER_SHARD = 500_000

# A block or a shard. Both have ``levels``, sorted unsigned 64-bit hashes. A shard's arrays have one row per level.
Arrays = dict[str, np.ndarray]
SendFn = Callable[[Arrays], np.ndarray]

_MESSAGE_ARROW_SCHEMA = pa.schema(
    {"target": pa.int32(), "source": pa.int32(), "payload": pa.binary()}
)
_MESSAGE_SCHEMA = "target int, source int, payload binary"
_SHARD_SCHEMA = f"{_MESSAGE_SCHEMA}, sums binary"
# A shard's state is stored as a message addressed to that shard, with this sentinel source ID.
_SHARD_STATE_SOURCE = -1


class LevelExchange:
    """Runs sweeps over ``blocks``: rows from :func:`serialize_block`, assigned round-robin to ``partitions``.

    Use as a context manager. The shards are written to shared storage after every sweep, and the cached
    blocks keep their lineage, so losing an executor only requires rerunning its tasks.
    """

    def __init__(self, blocks: DataFrame, partitions: int):
        self._spark = blocks.sparkSession
        self._partitions = partitions
        self._blocks = blocks.repartitionById(
            partitions, "target"
        ).sortWithinPartitions("target")
        self._shards = create_local_dataframe(self._spark, [], _MESSAGE_SCHEMA)
        self._updates, self._storage = [], ExitStack()
        self.sweeps = 0

    def __enter__(self) -> LevelExchange:
        self._blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        (link_count,) = self._blocks.selectExpr("coalesce(sum(links), 0)").first()
        self._shard_count = max(1, math.ceil(link_count / LINKS_PER_SHARD))
        return self

    def __exit__(self, *exc_info) -> None:
        self._blocks.unpersist()
        self._storage.close()

    def update(self, update_fn: Callable[[Arrays], None]) -> None:
        """Queue an in-place update of every shard. It is applied lazily in the next sweep and triggers no job."""
        self._updates.append(update_fn)

    def visit(
        self,
        send: SendFn,
        compute: Callable[[int, Arrays, np.ndarray | None], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``compute`` to each block's ID, arrays and the values sent for its levels, and return the rows.

        The sent values are None for a block without levels, and before the first sweep.
        """
        updates = tuple(self._updates)

        def scatter(batches):
            for batch in batches:
                for target, payload in zip(
                    batch["target"].to_pylist(), batch["payload"]
                ):
                    shard, routes = _load_shard(payload, updates)
                    values = send(shard)
                    yield from _build_messages(
                        target,
                        ((block_id, values[idx]) for block_id, idx in routes.items()),
                    ).to_batches()

        def compute_block(blocks, messages):
            sent = list(map(_deserialize, messages.sort_by("source")["payload"]))
            block = _deserialize(blocks["payload"][0])
            # A step that overshoots may overflow. Its likelihood is then non-finite, and the step is rejected.
            with np.errstate(all="ignore"):
                return compute(
                    blocks["target"][0].as_py(),
                    block,
                    np.concatenate(sent) if sent else None,
                )

        messages_df = self._shards.mapInArrow(scatter, _MESSAGE_SCHEMA).repartitionById(
            self._partitions, "target"
        )
        return (
            self._blocks.groupBy("target")
            .cogroup(messages_df.groupBy("target"))
            .applyInArrow(compute_block, schema)
        )

    def sweep(
        self,
        send: SendFn,
        compute: Callable[[Arrays, np.ndarray | None], tuple[np.ndarray, Sums]],
        receive: Callable[[Arrays, np.ndarray], Sums],
    ) -> Sums:
        """Scatter values to the blocks, ``compute`` per-level sums, and pass each shard's totals to ``receive``.

        ``compute`` and ``receive`` also return small aggregates, which are summed to form the result.
        """
        updates = tuple(self._updates)
        partial_sums_df = self.visit(
            send, partial(_process_block, compute, self._shard_count), _MESSAGE_SCHEMA
        )
        messages_by_shard = (
            self._shards.union(partial_sums_df)
            .repartitionById(self._shard_count, "target")
            .groupBy("target")
        )
        shards_df = messages_by_shard.applyInArrow(
            lambda messages: _reduce_shard_messages(messages, updates, receive),
            _SHARD_SCHEMA,
        )
        # Delete the previous sweep's shards as soon as the new ones are written.
        with self._storage.pop_all():
            stored_df = self._storage.enter_context(scratch_tables(self._spark))(
                shards_df
            )
        self._shards, self._updates = stored_df.drop("sums"), []
        self.sweeps += 1
        return merge_sums(
            pickle.loads(sums) for (sums,) in stored_df.select("sums").collect()
        )


def serialize_block(number: int, block: Arrays) -> pa.RecordBatch:
    """Serialize a block to a single row with columns ``target``, ``links`` and ``payload``."""
    target = pa.array([number], pa.int32())
    return pa.record_batch(
        {
            "target": target,
            "links": [len(block["levels"])],
            "payload": [pickle.dumps(block)],
        }
    )


def _deserialize(payload: pa.Scalar):
    return pickle.loads(payload.as_buffer())


def _load_shard(
    payload: pa.Scalar, updates: Sequence[Callable]
) -> tuple[Arrays, dict[int, np.ndarray]]:
    """Return the shard with ``updates`` applied, and a map from each block ID to the row indices of its levels."""
    shard, routes = _deserialize(payload)
    for update_fn in updates:
        update_fn(shard)
    return shard, routes


def _build_messages(source: int, payloads: Iterable[tuple[int, object]]) -> pa.Table:
    rows = [
        {"target": target, "source": source, "payload": pickle.dumps(value)}
        for target, value in payloads
    ]
    return pa.Table.from_pylist(rows, _MESSAGE_ARROW_SCHEMA)


def _process_block(
    compute: Callable, shards: int, number: int, block: Arrays, sent: np.ndarray | None
) -> pa.Table:
    """Compute a block's per-level sums and range-partition them by hash. One shard also gets its small aggregates."""
    level_sums, sums = compute(block, sent)
    levels = block["levels"]
    sums_shard = number % shards
    shard_ids = ((levels >> 32) * shards >> 32).astype(np.int64)
    targets = np.union1d(shard_ids, [sums_shard])
    slices = map(
        slice,
        np.searchsorted(shard_ids, targets),
        np.searchsorted(shard_ids, targets, "right"),
    )
    shard_slices = zip(targets.tolist(), slices)
    return _build_messages(
        number,
        (
            (
                target,
                (levels[idx], level_sums[idx], sums if target == sums_shard else {}),
            )
            for target, idx in shard_slices
        ),
    )


def _reduce_shard_messages(
    messages: pa.Table, updates: Sequence[Callable], receive: Callable
) -> pa.Table:
    messages = messages.sort_by("source")
    payloads = dict(zip(messages["source"].to_pylist(), messages["payload"]))
    state_payload = payloads.pop(_SHARD_STATE_SOURCE, None)
    block_levels, level_sums, sums = zip(*map(_deserialize, payloads.values()))
    if state_payload is None:
        shard = {"levels": np.unique(np.concatenate(block_levels))}
        routes = {
            block_id: np.searchsorted(shard["levels"], levels)
            for block_id, levels in zip(payloads, block_levels)
        }
    else:
        shard, routes = _load_shard(state_payload, updates)
    totals = np.zeros((len(shard["levels"]), level_sums[0].shape[1]))
    with np.errstate(all="ignore"):
        for block_id, partial_sums in zip(payloads, level_sums):
            totals[routes[block_id]] += partial_sums
        sums = merge_sums([*sums, receive(shard, totals)])
    state_message = _build_messages(
        _SHARD_STATE_SOURCE, [(messages["target"][0].as_py(), (shard, routes))]
    )
    return state_message.append_column("sums", [[pickle.dumps(sums)]])


register_pickle_by_value(__name__)
