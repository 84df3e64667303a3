"""Exchange of many small (document, hash) entries in packed form.

Counting every n-gram of a corpus needs all entries of one hash in one place.
One row per entry would spend most time and disk on row headers. Here a task
packs its entries by hash range into one row per range, and Spark groups the
rows of each range. The number of ranges follows the size of the input, so a
group stays small however large the corpus is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.rows import parallelism

#: part of the exchange, row ids, entries of each id, their hashes in the ids'
#: order, and a mark that the sender may give them
PACKED = "slice long, ids binary, counts binary, hashes binary, marked boolean"


def slice_count(df: DataFrame, text_col: str, slice_bytes: int = 32 << 20) -> int:
    """Ranges needed for groups of about ``slice_bytes``, one for each shuffle
    partition at least; a word of text makes about one entry of 8 bytes."""
    size = df.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    return max(parallelism(df), int(size * 1.4 / slice_bytes) + 1)


def slice_of(hashes: np.ndarray, n: int) -> np.ndarray:
    """The range of each hash: ranges cut the hashes' order into n parts."""
    return ((hashes >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).astype(np.int64)


def pack(ids: np.ndarray, owners: np.ndarray, hashes: np.ndarray, part: np.ndarray,
         marked: bool = False, width: int = 8) -> pa.RecordBatch:
    """Rows of PACKED for entries (ids[owner], hash), one for each value of
    ``part``; ``owners`` ascend. Of each hash, the ``width`` low bytes are sent;
    ids are sent as differences, which compress well."""
    small = len(part) and part.max() < 2**16  # then numpy sorts by counting
    order = np.argsort(part.astype(np.uint16) if small else part, kind="stable")
    part, owners, hashes = part[order], owners[order], hashes[order]
    edge = np.flatnonzero(np.diff(part, prepend=-1))
    new = np.flatnonzero((np.diff(part, prepend=-1) != 0) | (np.diff(owners, prepend=-1) != 0))
    counts = np.diff(new, append=len(part)).astype(np.uint32)
    who = ids[owners[new]].astype(np.int64)
    of = np.searchsorted(new, [*edge, len(part)])
    ends = [*edge[1:], len(part)]
    sent = np.ascontiguousarray(hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width])
    return pa.RecordBatch.from_arrays([
        pa.array(part[edge], pa.int64()),
        pa.array([np.diff(who[a:b], prepend=0).tobytes() for a, b in zip(of, of[1:])], pa.binary()),
        pa.array([counts[a:b].tobytes() for a, b in zip(of, of[1:])], pa.binary()),
        pa.array([sent[a:b].tobytes() for a, b in zip(edge, ends)], pa.binary()),
        pa.array(np.full(len(edge), marked)),
    ], names=["slice", "ids", "counts", "hashes", "marked"])


def _joined(column: pa.ChunkedArray, dtype) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def unpack(table: pa.Table, width: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """The id and the hash of each entry in a group of PACKED rows."""
    ids = [np.cumsum(np.frombuffer(row, np.int64)) for row in table["ids"].to_pylist()]
    sent = _joined(table["hashes"], np.uint8).reshape(-1, width)
    hashes = np.zeros((len(sent), 8), np.uint8)
    hashes[:, :width] = sent
    return (np.repeat(np.concatenate([np.empty(0, np.int64), *ids]), _joined(table["counts"], np.uint32)),
            hashes.view("<u8").ravel().astype(np.uint64, copy=False))


def by_id(ids: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Each distinct id with the list of its values."""
    order = np.argsort(ids, kind="stable")
    ids, values = ids[order], values[order]
    edge = np.flatnonzero(np.diff(ids, prepend=ids[:1] - 1))
    offsets = pa.array(np.append(edge, len(ids)), pa.int32())
    return ids[edge], pa.ListArray.from_arrays(offsets, pa.array(values.view(np.int64)))
