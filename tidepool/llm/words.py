"""Texts as arrays of word codes, so that work per distinct word is done once.

Corpora repeat their words. Splitting a batch with Arrow and coding the words
by a dictionary lets an operator run its per-word step on the distinct words
and combine the results with numpy.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; longer single texts are handled alone.
SLICE_BYTES = 16 << 20
_RUN = re.compile(" +[^ ]*")


def slices(batches: Iterator[pa.RecordBatch], column: str,
           max_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut batches so that each holds about ``max_bytes`` of text; yields them
    with the text column, nulls as empty texts."""
    for batch in batches:
        text = pc.fill_null(batch.column(batch.schema.get_field_index(column)), "")
        ends = np.cumsum(pc.binary_length(text).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < len(text):
            before = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(at, stop - at), text.slice(at, stop - at)
            at = stop


def coded(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Start offsets per text, a code per word, and the distinct words."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    words = lists.flatten().dictionary_encode()
    return offsets - offsets[0], words.indices.to_numpy(), words.dictionary


def spaced_units(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Cut texts into units of one space (implied before the first) plus what
    follows it; further spaces of a run stay at the head of the unit.

    Tokenizers that mark word starts never merge across such cuts. Returns
    the row of each text in the new order, then the output of ``coded``;
    units lack their first space."""
    runs = pc.or_(pc.match_substring(text, "  "), pc.starts_with(text, " "))
    odd = np.flatnonzero(runs.to_numpy(zero_copy_only=False))
    plain = np.flatnonzero(~runs.to_numpy(zero_copy_only=False))
    lists = pc.split_pattern(text.take(pa.array(plain)), " ")
    if len(odd):
        cut = [[u[1:] for u in _RUN.findall(" " + t)] for t in text.take(pa.array(odd)).to_pylist()]
        lists = pa.concat_arrays([lists, pa.array(cut, lists.type)])
    return np.concatenate([plain, odd]), *coded(lists)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive offsets; 0 where a span is empty."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values (splitmix64's finaliser)."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    x ^= x >> np.uint64(31)
    return x
