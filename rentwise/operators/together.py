"""Counting what members of lists have in common, inside one task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

VALUES_AT_ONCE = 4_000_000


def counted(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in these ranges of ``values``, ascending, and how often each occurs.

    Ranges are gathered a few million values at a time, so that memory follows the distinct values.
    """
    found, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    ends = np.cumsum(lengths)
    at = 0
    while at < len(starts):
        until = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + VALUES_AT_ONCE, "right")))
        size = lengths[at:until]
        places = np.repeat(starts[at:until] - np.cumsum(size) + size, size) + np.arange(size.sum())
        more, times = np.unique(values[places], return_counts=True)
        if len(found):
            more, which = np.unique(np.concatenate([found, more]), return_inverse=True)
            times = np.bincount(which, np.concatenate([counts, times])).astype(np.int64)
        found, counts, at = more, times, until
    return found, counts


def most_shared(table: pa.Table, top: int) -> pa.Table:
    """For each listing in ``held``, the ``top`` others that most rows have beside it in ``others``.

    Ties go to the smaller id.  A listing is one of its own row's ``others`` and is left out there.
    """
    held, others = (table.column(c).combine_chunks() for c in ("held", "others"))
    values, offsets = np.asarray(others.values), np.asarray(others.offsets).astype(np.int64)
    ends = np.asarray(held.offsets)
    listings = np.asarray(held.values)[ends[0] : ends[-1]]
    order = np.argsort(listings, kind="stable")
    rows = np.repeat(np.arange(len(held)), np.diff(ends))[order]
    distinct, first = np.unique(listings[order], return_index=True)
    out = []
    for listing, mine in zip(distinct.tolist(), np.split(rows, first[1:])):
        ids, shared = counted(values, offsets[mine], offsets[mine + 1] - offsets[mine])
        ids, shared = ids[ids != listing], shared[ids != listing]
        if len(ids) > 10 * top:
            kept = shared >= np.partition(shared, -top)[-top]
            ids, shared = ids[kept], shared[kept]
        best = np.argsort(-shared, kind="stable")[:top]
        out.append((np.full(len(best), listing), np.arange(1, len(best) + 1), ids[best], shared[best]))
    columns = [np.concatenate(x) for x in zip(*out)]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64()]
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], ["property_id", "rank", "other_property_id", "shared_guests"])
