"""Token counts, token files and sampled pieces against the tokenizers' own output."""

import os
import sys
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tidepool.llm.sampled_pieces import decoded, sampled_pieces
from tidepool.llm.token_counts import token_counts
from tidepool.llm.token_files import WordEncoder, checked_tokens, read_tokens, token_folder, write_tokens

# Invented texts that mix scripts, spaces and strings that look like tokens.
TEXTS = [None, "", " ", "a", "  two  spaces ", "▁ marked ▁", "don't <s> </s> <0x0A> <|endoftext|>", "日本語 😀 é e\u0301",
         "line\nline\r\n\ttab", "word " * 3000, "x" * 5000, "12345 ².", "\x00",
         "Été ÅSE straße ŉ İstanbul ΟΔΟΣ ºª can't, over.,", "e\u0301te\u0301"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "extra") for i, t in enumerate(TEXTS)] + [(None, "no id", None), (3, "a", "again")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(3)


def model(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_counts_equal_the_library(docs):
    import sentencepiece
    sp = sentencepiece.SentencePieceProcessor(model_file=model("piece_bpe_32k.model"))
    got = {r.doc_id: r for r in token_counts(docs, limit=100).collect()}
    for i, text in enumerate(TEXTS):
        n = len(sp.encode(text or ""))
        assert (got[i].n_bytes, got[i].n_tokens, got[i].over_limit) == (len((text or "").encode()), n, n > 100), text
    assert token_counts(docs).count() == len(TEXTS) + 2


def test_token_files_hold_what_the_library_gives(docs):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(model("word_bpe_49k.json"))
    index = write_tokens(docs, token_folder(docs))
    checked = {(r.doc_id, r.n_tokens): r for r in checked_tokens(index).collect()}
    starts = sorted((r.start, r.n_tokens) for r in checked_tokens(index).collect())
    assert [s for s, _ in starts] == np.cumsum([0] + [n for _, n in starts])[:-1].tolist()
    for i, text in enumerate(TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert checked[i, len(ids)].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes()), text
    some = read_tokens(index.where("doc_id = 7")).collect()
    assert [r.tokens for r in some] == [tokenizer.encode(TEXTS[7], add_special_tokens=False).ids + [1]]


def test_every_letter_is_encoded_with_the_marks_after_it():
    with open(model("word_bpe_49k.json"), "rb") as f:
        encoder = WordEncoder(f.read())
    letters = [c for c in map(chr, range(sys.maxunicode + 1)) if c.isalpha()]
    texts = [f"{c}, al{c}. {c}.," for c in letters]
    ids, ends = encoder(pa.array(texts))
    want = encoder.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    assert [texts[i] for i, e in enumerate(want) if e.ids != ids[ends[i]:ends[i + 1]].tolist()] == []


def test_damaged_frames_are_noticed(tmp_path):
    import pyarrow as pa
    from tidepool.llm.token_files import FrameReader, FrameWriter
    path = str(tmp_path / "tokens")
    writer = FrameWriter(pa.OSFile(path, "wb"))
    writer.add(np.arange(100_000))
    writer.add(np.arange(5))
    writer.close()
    assert FrameReader(pa.memory_map(path)).read(100_000, 5).tolist() == [0, 1, 2, 3, 4]
    data = bytearray(open(path, "rb").read())
    data[-12] ^= 1  # damaged on purpose: a checksum in the seek table
    open(path, "wb").write(data)
    with pytest.raises(ValueError):
        FrameReader(pa.memory_map(path)).read(100_000, 5)


def test_sampled_pieces_restore_texts_and_repeat(docs):
    first = sampled_pieces(docs)
    rows = first.withColumn("back", decoded(first["pieces"])).collect()
    assert all(r.restored for r in rows) and len(rows) == len(TEXTS) + 2
    assert {r.doc_id: r.back for r in rows if r.doc_id not in (None, 3)} == {i: t or "" for i, t in enumerate(TEXTS) if i != 3}
    again = {(r.doc_id, r.n_pieces): r.pieces for r in sampled_pieces(docs.repartition(1)).collect()}
    assert all(again[r.doc_id, r.n_pieces] == r.pieces for r in rows)
    other = {r.doc_id: r.pieces for r in sampled_pieces(docs, seed=1).collect()}
    assert other[9] != next(r.pieces for r in rows if r.doc_id == 9)


def test_pieces_are_drawn_by_their_share_of_the_paths():
    import pyarrow as pa
    from tidepool.llm.sampled_pieces import PieceSampler
    sampler = PieceSampler(open(model("piece_bpe_32k.model"), "rb").read())
    weight = dict(zip(sampler.piece.tolist(), sampler.weight.tolist()))
    n = 20_000
    seen = sampler.encode(pa.array(["the"] * n), np.arange(n), 0).to_pylist()
    paths = {tuple(p) for p in seen}
    share = {p: float(np.prod([weight[i] for i in p])) for p in paths}
    for p in paths:
        expected = share[p] / sum(share.values())
        assert abs(sum(tuple(x) == p for x in seen) / n - expected) < 0.02
