"""Sampled SentencePiece segmentations, reproducible by row key and lossless.

All ways to cut a text into vocabulary pieces form a lattice. Forward
filtering sums the weight of every path to each position; backward sampling
then walks from the end to the start and picks each piece in proportion to
the paths that lead through it. The draws come from a hash of the row's key
and the place in the text, so a rerun, or another partitioning, gives the same
pieces. Characters outside the vocabulary become byte pieces, so that decoding
always restores the text.

Pieces never span the start of a word, so a text's lattice is a row of small
ones, filtered once per distinct word; the backward walks of all words in a
batch advance together in numpy.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.storage import per_process
from tidepool.llm.words import mixed, slices, spaced_units

#: Bytes of text sampled at once; bounds the lattice held in memory.
SLICE_BYTES = 1 << 20
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


class PieceSampler:
    """Encodes texts by sampling from the piece lattice, and decodes pieces.

    Pieces weigh 1 / (rank + 3), Zipf's law over the vocabulary's own order,
    since byte-pair models carry ranks and no probabilities."""

    def __init__(self, model: bytes):
        import sentencepiece
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        every = range(sp.get_piece_size())
        self.byte = {int(sp.id_to_piece(i)[3:5], 16): i for i in every if sp.is_byte(i)}
        if len(self.byte) < 256:
            raise ValueError("the model lacks byte pieces, so it can't restore every text")
        normal = [i for i in every if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i))]
        normal.sort(key=lambda i: (-sp.get_score(i), i))
        text = {i: sp.id_to_piece(i).replace("▁", " ") for i in normal}
        if any(" " in t.lstrip(" ") for t in text.values()):
            raise ValueError("the model joins words across spaces; texts can't be cut there")
        self._grow({text[i]: (i, 1.0 / (rank + 3)) for rank, i in enumerate(normal)})
        surfaces = [text.get(i, "").encode() for i in every]
        for value, i in self.byte.items():
            surfaces[i] = bytes([value])
        self.surfaces = pa.array(surfaces, pa.binary())

    def _grow(self, pieces: dict[str, tuple[int, float]]) -> None:
        """Lay the vocabulary out as a trie: sorted (node, character) edges."""
        nodes, edges = {"": 0}, {}
        for piece in sorted(pieces):
            for i in range(1, len(piece) + 1):
                if piece[:i] not in nodes:
                    nodes[piece[:i]] = len(nodes)
                    edges[nodes[piece[:i - 1]] << 21 | ord(piece[i - 1])] = nodes[piece[:i]]
        self.edges = np.array(sorted(edges), np.int64)
        self.child = np.array([edges[e] for e in self.edges.tolist()], np.int32)
        self.piece = np.zeros(len(nodes), np.int32)
        self.weight = np.zeros(len(nodes))
        for piece, (i, weight) in pieces.items():
            self.piece[nodes[piece]], self.weight[nodes[piece]] = i, weight

    def _arcs(self, chars: np.ndarray, ends: np.ndarray):
        """Every piece found in the units: start, end, id and weight.

        ``chars`` holds the units one after the other; ``ends`` has the end of
        the unit that each character is in. An id below 0 stands for a
        character that has no piece of its own."""
        start, node, length, found = np.arange(len(chars), dtype=np.int32), np.zeros(len(chars), np.int32), 0, []
        while len(start):
            key = node.astype(np.int64) << 21 | chars[start + length]
            at = np.minimum(np.searchsorted(self.edges, key), len(self.edges) - 1)
            hit = self.edges[at] == key
            start, node, length = start[hit], self.child[at[hit]], length + 1
            whole = self.weight[node] > 0
            found.append((start[whole], start[whole] + length, self.piece[node[whole]], self.weight[node[whole]]))
            if length == 1:
                alone = np.ones(len(chars), bool)
                alone[start[whole]] = False
                alone = np.flatnonzero(alone).astype(np.int32)
                ids = -chars[alone].astype(np.int32)
                for byte, i in self.byte.items():
                    if byte < 128:
                        ids[ids == -byte] = i
                found.append((alone, alone + 1, ids, np.full(len(alone), 1e-6)))
            more = start + length < ends[start]
            start, node = start[more], node[more]
        return [np.concatenate(x) for x in zip(*found)]

    def _filtered(self, units: list[str]):
        """Forward filtering of all units at once.

        Returns the first position and length of each unit; for each end, its
        first piece; for the pieces in order of their end: the running sum of
        their shares of the paths to that end, their start and their id."""
        spaced = [" " + u for u in units]
        size = np.fromiter(map(len, spaced), np.int64, len(spaced))
        chars = np.frombuffer("".join(spaced).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        first = np.cumsum(size) - size
        begin = np.repeat(first, size)
        start, end, ids, weight = self._arcs(chars, begin + np.repeat(size, size))
        order = np.argsort(end, kind="stable")
        start, end, ids, weight = start[order], end[order], ids[order], weight[order]
        opening = start == begin[start]
        depth = end - begin[start]
        by_depth = np.argsort(depth.astype(np.uint16) if size.max(initial=0) < 1 << 16 else depth, kind="stable")
        stops = np.cumsum(np.bincount(depth, minlength=1))
        paths, share = np.zeros(len(chars) + 1), np.empty(len(end))
        for before, stop in zip(stops, stops[1:]):
            now = by_depth[before:stop]
            new = np.flatnonzero(np.diff(end[now], prepend=-1))
            into = np.where(opening[now], 1.0, paths[start[now]]) * weight[now]
            total = np.add.reduceat(into, new)
            share[now] = into / np.repeat(total, np.diff(new, append=len(now)))
            here = end[now[new]]
            paths[here] = total
            for p in here[total < 1e-150].tolist():  # only ratios matter
                paths[max(begin[p - 1] + 1, p - 64):p + 1] *= 1e150
        reach = np.flatnonzero(np.diff(end, prepend=-1))
        share = np.cumsum(share)
        share -= np.repeat(np.concatenate([[0.0], share])[reach], np.diff(reach, append=len(end)))
        share[np.append(reach[1:], len(end)) - 1] = 1.0
        return first, size, reach, share, start, ids

    def encode(self, text: pa.Array, row_keys: np.ndarray, seed: int) -> pa.ListArray:
        """Sampled piece ids of each text; ``row_keys`` are 64-bit integers."""
        order, offsets, codes, units = spaced_units(text)
        first, size, reach, shares, starts, ids = self._filtered(units.to_pylist())

        lengths = np.diff(offsets)
        row = np.repeat(order, lengths)
        place = np.arange(len(codes)) - np.repeat(offsets[:-1], lengths)
        draws = mixed(row_keys.astype(np.uint64)[row] + np.uint64(seed) * _GOLDEN) + place.astype(np.uint64) * _GOLDEN
        first = first[codes]
        at = first + size[codes]
        walking, steps, count = np.arange(len(codes)), [], np.zeros(len(codes), np.int64)
        while len(walking):
            end = at[walking]
            u = (mixed(draws[walking] + (end - first[walking]).astype(np.uint64)) >> np.uint64(40)) / 2.0**24
            arc = reach[end - 1]
            later = np.flatnonzero(shares[arc] <= u)
            while len(later):
                arc[later] += 1
                later = later[shares[arc[later]] <= u[later]]
            steps.append((walking, ids[arc]))
            count[walking] += 1
            at[walking] = starts[arc]
            walking = walking[starts[arc] > first[walking]]
        ends = np.cumsum(count)
        out = np.empty(ends[-1] if len(ends) else 0, np.int32)
        for back, (words, piece) in enumerate(steps, 1):
            out[ends[words] - back] = piece
        cuts = np.concatenate([[0], ends])[offsets]
        out, cuts = self._spelled(out, cuts)
        lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(out))
        back = np.empty(len(order), np.int64)
        back[order] = np.arange(len(order))
        empty = pc.equal(text, "").to_numpy(zero_copy_only=False)
        lists = lists.take(pa.array(back))
        return pc.if_else(pa.array(~empty), lists, pa.scalar([], lists.type)) if empty.any() else lists

    def _spelled(self, out: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters without a piece by the pieces of their bytes."""
        odd = np.flatnonzero(out < 0)
        if not len(odd):
            return out, cuts
        spelled = [[self.byte[b] for b in chr(-c).encode("utf-8", "surrogatepass")] for c in out[odd].tolist()]
        size = np.ones(len(out), np.int64)
        size[odd] = [len(x) for x in spelled]
        ends = np.cumsum(size)
        longer = np.repeat(out, size)
        for end, ids in zip(ends[odd].tolist(), spelled):
            longer[end - len(ids):end] = ids
        return longer, np.concatenate([[0], ends])[cuts]

    def decode(self, pieces: pa.ListArray) -> pa.Array:
        """The text of each list of pieces."""
        parts = self.surfaces.take(pieces.flatten())
        ends = np.concatenate([[0], np.cumsum(pc.binary_length(parts).to_numpy(zero_copy_only=False), dtype=np.int64)])
        cuts = pieces.offsets.to_numpy().astype(np.int64)
        cuts = ends[cuts - cuts[0]]
        filled = np.diff(cuts) > 0  # texts with pieces begin with a space of their own
        data = np.delete(np.frombuffer(parts.buffers()[2] or b"", np.uint8)[:ends[-1]], cuts[:-1][filled])
        cuts[1:] -= np.cumsum(filled)
        return pa.Array.from_buffers(pa.binary(), len(pieces), [
            None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data)]).cast(pa.string())


def _model(path: str | None) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def sampled_pieces(docs: DataFrame, model_path: str | None = None, *, seed: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One sampled segmentation per row: its id, ``pieces``, ``n_pieces`` and
    ``restored``, whether decoding them gave the text back.

    Rows with equal ids and texts get equal pieces. Null texts count as empty;
    an empty text has no pieces. A null id is a key like any other. Other
    columns aren't read, and an empty table gives no rows."""
    model = _model(model_path)
    rows = docs.select(docs[id_col].alias("doc_id"), F.xxhash64(docs[id_col]).alias("key"), docs[text_col].alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def run(batches):
        sampler = per_process(model, PieceSampler)
        for batch, text in slices(batches, "text", SLICE_BYTES):
            pieces = sampler.encode(text, batch.column(1).to_numpy(), seed)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pieces, pc.list_value_length(pieces), pc.equal(sampler.decode(pieces), text)],
                ["doc_id", "pieces", "n_pieces", "restored"])

    return rows.mapInArrow(run, f"doc_id {kind}, pieces array<int>, n_pieces int, restored boolean")


def decoded(pieces: Column, model_path: str | None = None) -> Column:
    """The text that a column of piece ids stands for; null where it is null."""
    model = _model(model_path)

    @F.pandas_udf("string")
    def text(ids: pd.Series) -> pd.Series:
        lists = pa.array(ids, pa.list_(pa.int32()))
        out = per_process(model, PieceSampler).decode(pa.array(ids.map(lambda x: [] if x is None else x), lists.type))
        return out.to_pandas().where(ids.notna(), None)

    return text(pieces)
