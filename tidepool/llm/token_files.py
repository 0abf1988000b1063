"""Token ids of documents in files that can be read in parts.

A file is a run of independent Zstandard frames, each with the ids (unsigned
32-bit, little-endian) of whole documents, and a seek table at the end, in the
public "seekable" layout: a skippable frame that lists compressed size, size
and checksum per frame. Any Zstandard tool can unpack the whole file; a reader
that wants a few documents unpacks their frames alone and checks them.
"""

from __future__ import annotations

import os
import struct
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidepool.llm.storage import open_input, open_output, per_process, save
from tidepool.llm.words import coded, slices
from tidepool.session import new_run_dir

#: Ids after which a frame is closed, and distinct words a worker remembers.
FRAME_IDS, REMEMBERED = 1 << 16, 1_000_000
#: Magic numbers of the seekable layout: skippable frame, end of the seek table.
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1


class FrameWriter:
    """Writes documents to a stream; ``close`` adds the seek table."""

    def __init__(self, stream):
        import zstandard
        self.stream, self.frames, self.held, self.size = stream, [], [], 0
        self.packer = zstandard.ZstdCompressor(level=1)

    def add(self, ids: np.ndarray) -> None:
        self.held.append(ids.astype("<u4", copy=False).tobytes())
        self.size += len(ids)
        if self.size >= FRAME_IDS:
            self._flush()

    def _flush(self) -> None:
        import xxhash
        if self.held:
            data = b"".join(self.held)
            packed = self.packer.compress(data)
            self.stream.write(packed)
            self.frames.append(struct.pack("<III", len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
            self.held, self.size = [], 0

    def close(self) -> None:
        self._flush()
        table = b"".join(self.frames) + struct.pack("<IBI", len(self.frames), 0x80, _SEEKABLE)
        self.stream.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.stream.close()


class FrameReader:
    """Reads ids from a file by their place, unpacking only the frames they're in."""

    def __init__(self, stream):
        import zstandard
        self.stream, self.unpacker, self.last = stream, zstandard.ZstdDecompressor(), (-1, b"")
        end = stream.size()
        frames, flags, magic = struct.unpack("<IBI", stream.read_at(9, end - 9))
        if magic != _SEEKABLE or not flags & 0x80:
            raise ValueError("not a token file: it has no seek table with checksums")
        table = np.frombuffer(stream.read_at(frames * 12, end - 9 - frames * 12), "<u4").reshape(-1, 3).astype(np.int64)
        self.packed, self.checks = np.concatenate([[0], np.cumsum(table[:, 0])]), table[:, 2]
        self.starts = np.concatenate([[0], np.cumsum(table[:, 1])])

    def _frame(self, i: int) -> bytes:
        import xxhash
        if self.last[0] != i:
            data = self.unpacker.decompress(self.stream.read_at(int(self.packed[i + 1] - self.packed[i]), int(self.packed[i])))
            if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != self.checks[i]:
                raise ValueError(f"frame {i} is damaged")
            self.last = i, data
        return self.last[1]

    def read(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from place ``start``; a document lies in one frame."""
        if not count:
            return np.empty(0, "<u4")
        i = int(np.searchsorted(self.starts, start * 4, "right")) - 1
        return np.frombuffer(self._frame(i), "<u4", count, start * 4 - int(self.starts[i]))


class WordEncoder:
    """Token ids of texts, encoding each distinct word once where the tokenizer
    drops white space, so that words don't affect each other."""

    def __init__(self, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_buffer(model)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        one, both = (self._plain([t])[0] for t in ("ab", " ab  ab "))
        self.by_word = one + one == both
        #: Whether commas and full stops after a letter are tokens of their own.
        self.by_mark = self._plain(["ab.,"])[0] == one + self._plain([".,"])[0]
        self.apart: dict[str, bool] = {}
        self.letters = self._letters()
        self.known: dict[str, bytes] = {}

    def _letters(self) -> dict[int, str]:
        """What the tokenizer makes of each Latin letter before it merges them.

        Empty unless letters stay together and don't affect each other, nor
        spell a special token: then words of letters can skip those steps,
        which take most of the time."""
        steps = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        if None in steps:
            return {}
        pieces = self._pieces
        found = {c: pieces(c) for c in map(chr, range(0x250)) if c.isalpha()}
        table = {ord(c): p[0] for c, p in found.items() if len(p) == 1}
        word = "".join(map(chr, table))
        special = any(set(t.content) <= set(word) for t in self.tokenizer.get_added_tokens_decoder().values())
        return table if not special and pieces(word) == ["".join(table.values())] else {}

    def _pieces(self, text: str) -> list[str]:
        """The parts of a text that the tokenizer merges on their own."""
        normal, cut = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        return [p for p, _ in cut.pre_tokenize_str(normal.normalize_str(text) if normal else text)] if cut else [text]

    def _keeps_apart(self, letter: str) -> bool:
        """Whether marks after the letter are parts of their own. They aren't
        where the letter ends in a combining sign once it is normalised."""
        if letter not in self.apart:
            alone = self._pieces(letter)
            self.apart[letter] = all(self._pieces(letter + mark) == alone + self._pieces(mark) for mark in ",.")
        return self.apart[letter]

    def _learn(self, words: list[str]) -> None:
        """Add the ids of words to ``known``."""
        letters, merge, rest = set(map(chr, self.letters)), self.tokenizer.model.tokenize, []
        for w in words:
            if w and letters.issuperset(w):
                self.known[w] = array("I", [t.id for t in merge(w.translate(self.letters))]).tobytes()
            else:
                rest.append(w)
        for start in range(0, len(rest), 10_000):
            part = rest[start:start + 10_000]
            self.known.update(zip(part, (array("I", i).tobytes() for i in self._plain(part))))

    def _plain(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def __call__(self, text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and the offsets of each text in them."""
        if not self.by_word:
            ids = self._plain(text.to_pylist())
            return np.fromiter((i for x in ids for i in x), np.uint32), np.cumsum([0, *map(len, ids)])
        offsets, codes, words = coded(pc.split_pattern(text, " "))
        words, known = words.to_pylist(), self.known
        if len(known) > REMEMBERED:
            known.clear()
        marked = {}
        new = {w for w in words if w not in known}
        if self.by_mark:
            marked = {w: bare for w in new if w[-1:] in (",", ".") and (bare := w.rstrip(",."))[-1:].isalpha() and self._keeps_apart(bare[-1])}
            new -= marked.keys()
            new.update(p for w, bare in marked.items() for p in (bare, w[len(bare):]) if p not in known)
        self._learn(list(new))
        for w, bare in marked.items():
            known[w] = known[bare] + known[w[len(bare):]]
        encoded = [known[w] for w in words]
        size = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        flat, first = np.frombuffer(b"".join(encoded), np.uint32), np.cumsum(size) - size
        ends = np.cumsum(size[codes])
        place = np.repeat(first[codes] - (ends - size[codes]), size[codes]) + np.arange(ends[-1] if len(ends) else 0)
        return flat[place], np.concatenate([[0], ends])[offsets]


def write_tokens(docs: DataFrame, folder: str, tokenizer_path: str | None = None, *, end_id: int = 1) -> DataFrame:
    """Write the ids of all documents to files in ``folder``, in order of id.

    Returns the index, one row per row of ``docs``: ``doc_id``, ``file``,
    ``at`` (ids before it in the file), ``n_tokens`` and ``start`` (ids of all
    documents before it). ``end_id`` follows each document. A null text counts
    as empty, null ids come first, repeated ids keep a row each, and an empty
    table gives an empty index. The index names finished files only, so retried
    tasks do no harm."""
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as f:
        model = f.read()
    sent = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]):
        encoder, writer, at = per_process(sent.value, WordEncoder), None, 0
        for batch, text in slices(batches, "text", 8 << 20):
            if writer is None:
                path, stream = open_output(folder, ".tokens.zst")
                writer = FrameWriter(stream)
            ids, cuts = encoder(text)
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                writer.add(np.append(ids[a:b], np.uint32(end_id)))
            size = np.diff(cuts) + 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([path] * len(batch)), pa.array(at + np.cumsum(size) - size), pa.array(size)],
                ["doc_id", "file", "at", "n_tokens"])
            at += int(size.sum())
        if writer is not None:
            writer.close()

    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    index = save(ordered.mapInArrow(run, f"doc_id {kind}, file string, at long, n_tokens long"), "token-index")
    files = index.groupBy("file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("n"))
    before = W.orderBy(F.col("first").asc_nulls_first(), "file").rowsBetween(W.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return index.join(files, "file").select("doc_id", "file", "at", "n_tokens", (F.col("before") + F.col("at")).alias("start"))


def read_tokens(index: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` and ``tokens`` of the documents in ``index``, any
    rows of what ``write_tokens`` returned."""
    def run(batches):
        for ids, start, tokens in _documents(batches):
            yield pa.RecordBatch.from_arrays([ids, start, pa.array([t.astype(np.int64) for t in tokens], pa.list_(pa.int64()))],
                                             ["doc_id", "start", "tokens"])
    return _by_file(index).mapInArrow(run, f"doc_id {index.schema['doc_id'].dataType.simpleString()}, start long, tokens array<long>")


def checked_tokens(index: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and the CRC-32 of the ids, as read back."""
    def run(batches):
        for ids, start, tokens in _documents(batches):
            yield pa.RecordBatch.from_arrays(
                [ids, start, pa.array([len(t) for t in tokens], pa.int64()), pa.array([zlib.crc32(t.tobytes()) for t in tokens], pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])
    return _by_file(index).mapInArrow(
        run, f"doc_id {index.schema['doc_id'].dataType.simpleString()}, start long, n_tokens long, ids_crc32 long")


def _by_file(index: DataFrame) -> DataFrame:
    files = max(1, index.select("file").distinct().count())
    return index.repartition(files, "file").sortWithinPartitions("file", "at")


def _documents(batches):
    path, reader = None, None
    for batch in batches:
        batch = batch.select(["doc_id", "start", "file", "at", "n_tokens"])
        for first in range(0, len(batch), 1000):
            part, tokens = batch.slice(first, 1000), []
            for file, at, n in zip(*(part.column(c).to_pylist() for c in (2, 3, 4))):
                if file != path:
                    path, reader = file, FrameReader(open_input(file))
                tokens.append(reader.read(at, n))
            yield part.column(0), part.column(1), tokens


def token_folder(docs: DataFrame) -> str:
    """A new folder for token files in the session's shared folder."""
    return new_run_dir(docs.sparkSession, "token-files")
