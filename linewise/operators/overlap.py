"""Counting the users that items have in common, for two slices of a catalogue at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ROWS_PER_BATCH = 100_000


def by_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bring a batch's rows ``(slice, user, item)`` together as one row for each slice."""
    for batch in batches:
        part, user, item = (column.to_numpy() for column in batch.columns)
        order = np.argsort(part, kind="stable")
        found, first = np.unique(part[order], return_index=True)
        ends = pa.array(np.append(first, len(part)).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [pa.array(found), *[pa.ListArray.from_arrays(ends, pa.array(x[order])) for x in (user, item)]],
            ["slice", "users", "movies"])


def _lists(keys: np.ndarray, values: np.ndarray, n: int) -> list[np.ndarray]:
    """The values of each key from 0 to ``n - 1``."""
    ends = np.cumsum(np.bincount(keys, minlength=n))
    return np.split(values[np.argsort(keys, kind="stable")], ends[:-1])


def _largest(both: np.ndarray, size: int, sizes: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` largest shares ``both / either`` above 0, ties to the first place."""
    at = np.flatnonzero(both)
    share = both[at] / (size + sizes[at] - both[at])
    columns = len(at) // 32
    if columns > most:
        # ``most`` columns of 32 shares hold one that reaches the limit, so the largest shares all do.
        limit = np.partition(share[:32 * columns].reshape(32, columns).max(axis=0), -most)[-most]
        at, share = at[share >= limit], share[share >= limit]
    return at[np.argsort(-share, kind="stable")[:most]]


def common_raters(nearest: int | None):
    """Count the users of every pair of items between the two slices of a partition, or within its only one.

    Rows are ``(slice, users, items)``. Each pair comes once, smaller item first, and an item
    with itself; or, with ``nearest``, only each item's pairs with the largest shares.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [batch for batch in batches if len(batch)]
        if not rows:
            return
        table = pa.Table.from_batches(rows).combine_chunks()
        part = np.repeat(table.column(0).to_numpy(), pc.list_value_length(table.column(1)).to_numpy())
        names, user = np.unique(pc.list_flatten(table.column(1)).to_numpy(), return_inverse=True)
        item = pc.list_flatten(table.column(2)).to_numpy()
        sides = []
        for k in np.unique(part):
            ids, place = np.unique(item[part == k], return_inverse=True)
            sides.append((ids, place, user[part == k], np.bincount(place)))
        pairs = [(sides[0], sides[-1])] + ([(sides[1], sides[0])] if nearest and len(sides) > 1 else [])
        for (ids, place, users, sizes), (other_ids, other_place, other_users, other_sizes) in pairs:
            seen = _lists(other_users, other_place, len(names))
            found, held = [], 0
            for at, audience in enumerate(_lists(place, users, len(ids))):
                both = np.bincount(np.concatenate([seen[u] for u in audience.tolist()]), minlength=len(other_ids))
                if nearest:
                    if ids is other_ids:
                        both[at] = 0
                    to = _largest(both, sizes[at], other_sizes, nearest)
                else:
                    to = np.flatnonzero(both)
                    to = to[to >= at] if ids is other_ids else to
                found.append((np.full(len(to), ids[at]), other_ids[to], both[to], sizes[at] + other_sizes[to] - both[to]))
                held += len(to)
                if held > ROWS_PER_BATCH:
                    yield _batch(found, nearest is None)
                    found, held = [], 0
            if held:
                yield _batch(found, nearest is None)

    return run


def _batch(found: list[tuple[np.ndarray, ...]], in_order: bool) -> pa.RecordBatch:
    a, b, n, either = (np.concatenate(column) for column in zip(*found, strict=True))
    if in_order:
        a, b = np.minimum(a, b), np.maximum(a, b)
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (a, b, n, either)], ["movie_a", "movie_b", "n", "n_either"])
