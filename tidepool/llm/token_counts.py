"""Token counts of whole texts under a SentencePiece byte-pair model.

Only the count is wanted, so no identifiers are made: the text starts as one
symbol per character (one per byte where the vocabulary lacks the character),
the adjacent pair of lowest rank merges again and again, and the count is the
number of initial symbols minus the number of merges.
"""

from __future__ import annotations

import os
import re
import string
from heapq import heapify, heappop, heappush
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidepool.llm.storage import per_process
from tidepool.llm.words import slices, spaced_units, sums

#: Distinct words whose count a worker remembers.
REMEMBERED = 1_000_000
_MARKS = re.escape(string.punctuation + "\n")
#: Between a letter or digit and punctuation. Models don't merge there, except
#: for a few superscripts; each model is searched for exceptions when loaded.
_EDGE = re.compile(rf"(?<=[^\W_¹²³])(?=[{_MARKS}])|(?<=[{_MARKS}])(?=[^\W_¹²³])")


class MergeCounter:
    """Counts the tokens of text units by byte-pair merging."""

    def __init__(self, model: bytes):
        import sentencepiece
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        score = {pieces.id_to_piece(i).replace("▁", " "): pieces.get_score(i)
                 for i in range(pieces.get_piece_size())
                 if not (pieces.is_byte(i) or pieces.is_control(i) or pieces.is_unknown(i))}
        place = {s: i for i, s in enumerate(sorted(set(score.values()), reverse=True))}
        #: Rank in the high bits, so that rank + position orders pairs in a heap.
        self.rank = {piece: place[s] << 32 for piece, s in score.items()}
        if any(" " in p.lstrip(" ") for p in self.rank):
            raise ValueError("the model joins words across spaces; texts can't be cut there")
        self.single = {p for p in self.rank if len(p) == 1}
        self.cuts = not any(map(_EDGE.search, self.rank))
        self.known: dict[str, int] = {}

    def count(self, unit: str) -> int:
        """Tokens of a piece of text by merging alone."""
        rank, symbols = self.rank, list(unit)
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [rank[pair] + i for i, pair in enumerate(map(add, symbols, symbols[1:])) if pair in rank]
        heapify(heap)
        tokens = n
        if not self.single.issuperset(unit):
            tokens += sum(len(c.encode()) - 1 for c in symbols if c not in rank)
        while heap:
            top = heappop(heap)
            i = top & 0xFFFFFFFF
            j = after[i]
            if not symbols[i] or j >= n or rank.get(pair := symbols[i] + symbols[j]) != top - i:
                continue  # one of the two has merged since
            symbols[i], symbols[j] = pair, ""
            after[i] = k = after[j]
            tokens -= 1
            if k < n:
                before[k] = i
                if (new := pair + symbols[k]) in rank:
                    heappush(heap, rank[new] + i)
            if (h := before[i]) >= 0 and (new := symbols[h] + pair) in rank:
                heappush(heap, rank[new] + h)
        return tokens

    def total(self, unit: str) -> int:
        """Tokens of one unit: the sum over its parts."""
        known = self.known
        if (n := known.get(unit)) is None:
            parts = _EDGE.split(unit) if self.cuts else [unit]
            n = self.count(unit) if len(parts) == 1 else sum(map(self.total, parts))
            if len(unit) < 64:
                known[unit] = n
        return n

    def counts(self, units: list[str]) -> np.ndarray:
        """Tokens of each unit, given without its first space."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        return np.fromiter((self.total(" " + unit) for unit in units), np.int64, len(units))

    def __call__(self, text: pa.Array) -> np.ndarray:
        """Tokens of each text; an empty text has none."""
        # the library writes spaces as U+2581 and so takes the two for the same
        order, offsets, codes, units = spaced_units(pc.replace_substring(text, "▁", " "))
        out = np.empty(len(text), np.int64)
        out[order] = sums(self.counts(units.to_pylist())[codes], offsets)
        out[pc.equal(text, "").to_numpy(zero_copy_only=False)] = 0
        return out


def token_counts(docs: DataFrame, model_path: str | None = None, *, id_col: str = "doc_id",
                 text_col: str = "text", limit: int = 4096) -> DataFrame:
    """Bytes, tokens and whether the tokens exceed ``limit``, for every row.

    ``model_path`` defaults to the byte-pair model in ``$TOKENIZER_DIR``. Only
    the id and text columns are read, so others may have any name. A null text
    counts as empty (0 bytes, 0 tokens); null and repeated ids are kept as
    they are, one output row per input row; an empty table gives no rows."""
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    rows = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def run(batches):
        counter = per_process(model, MergeCounter)
        for batch, text in slices(batches, "text"):
            tokens = counter(text)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pc.binary_length(text).cast(pa.int64()), pa.array(tokens), pa.array(tokens > limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return rows.mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")
