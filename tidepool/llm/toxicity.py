"""Toxicity scores from a weighted lexicon.

``fit`` learns which word beginnings mark texts labelled toxic and how strong
each is. ``scores`` folds a text (case, accents, letters borrowed from other
alphabets, digits and signs put for letters), finds all terms in one pass with
an Aho-Corasick automaton, takes out exceptions (harmless longer words that
begin with a term) and divides the weight found by the length of the text.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.storage import per_process, save
from tidepool.llm.words import slices

#: Labelled rows that the lexicon is learned from, at most: those with the
#: smallest hashes of their ids.
TRAINING_ROWS = 30_000
#: Letters of other alphabets and digits that are drawn like Latin letters.
LOOKALIKES = dict(zip("авеіјкмнорсѕтухαβεικνορτυχ013457", "abeijkmhopcstyxabeikvoptuxoieast"))
_SIGNS = re.compile(r"(?<=\w)[@$!](?=\w)")
_SIGN = {"@": "a", "$": "s", "!": "i"}
TERM_LENGTHS = range(3, 13)


class _Folded(dict):
    """Character table for ``str.translate``, filled as characters turn up."""

    def __missing__(self, code: int) -> str:
        base = unicodedata.normalize("NFKD", chr(code).lower())[0]
        base = LOOKALIKES.get(base, base)
        self[code] = base if base.isalnum() else "" if unicodedata.combining(chr(code)) else " "
        return self[code]


_TABLE = _Folded()


def folded(text: str) -> str:
    """The text in plain letters, each word with a space before and after."""
    if "@" in text or "$" in text or "!" in text:
        text = _SIGNS.sub(lambda m: _SIGN[m[0]], text)
    return f" {text.translate(_TABLE)} "


@dataclass(frozen=True)
class Lexicon:
    """``terms`` have weights; a term is a word's beginning, or a whole word if
    it ends in a space. Inside ``exceptions`` terms don't count. ``slope`` and
    ``offset`` turn the weight per root of the word count into a probability."""

    terms: dict[str, float]
    exceptions: tuple[str, ...] = ()
    slope: float = 1.0
    offset: float = -3.0


class Matcher:
    def __init__(self, lexicon: Lexicon):
        import ahocorasick
        self.lexicon, self.found = lexicon, ahocorasick.Automaton()
        for term, weight in lexicon.terms.items():
            self.found.add_word(f" {term}", (len(term), weight))
        for phrase in lexicon.exceptions:
            self.found.add_word(f" {phrase}", (len(phrase), None))
        self.found.make_automaton()

    def density(self, text: str) -> float:
        """Weight of the terms found, over the square root of the word count."""
        if not self.lexicon.terms:
            return 0.0
        text = folded(text)
        hits, spared = {}, set()
        for end, (size, weight) in self.found.iter(text):
            if weight is None:
                spared.add(end - size)
            else:
                hits[end - size] = max(weight, hits.get(end - size, 0.0))
        total = sum(w for at, w in hits.items() if at not in spared)
        return total / math.sqrt(1 + text.count(" ")) if total else 0.0

    def score(self, text: str) -> float:
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, self.lexicon.offset + self.lexicon.slope * self.density(text)))))


def _terms(text: str) -> set[str]:
    """Word beginnings and whole words of a text."""
    out = set()
    for word in set(folded(text).split()):
        out.update(word[:n] for n in TERM_LENGTHS if n <= len(word))
        if len(word) >= TERM_LENGTHS[0]:
            out.add(word + " ")
    return out


def _group(text: str) -> int:
    """Near copies mostly share the smallest hash of their word triples; each
    such group counts once, or a much copied text would fill the lexicon."""
    import xxhash
    words = text.split()
    return min((xxhash.xxh3_64_intdigest(" ".join(words[i:i + 3])) for i in range(max(1, len(words) - 2))), default=0) >> 1


def _counted(rows: DataFrame, wanted: frozenset[str] | None = None) -> DataFrame:
    """In how many texts each term occurs; ``wanted`` limits the terms."""
    def run(batches: Iterable[pa.RecordBatch]):
        seen = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                terms = _terms(text)
                seen.update(terms if wanted is None else terms & wanted)
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())],
                                         ["term", "n"])
    return rows.select("text").mapInArrow(run, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))


def chosen_terms(toxic: dict[str, int], clean: dict[str, int], n_toxic: int, n_clean: int):
    """Terms whose share of toxic texts can't be chance among so many terms.

    Of terms that begin alike the longest with nearly the same support stands
    for the rest."""
    base = n_toxic / (n_toxic + n_clean)
    needed = math.log(10 * (len(toxic) + 1))

    def evidence(term):
        a, c = toxic[term], clean.get(term, 0)
        p = (a + 0.1) / (a + c + 0.2)
        return a * math.log(p / base) + c * math.log((1 - p) / (1 - base)) if p > max(base, 0.4) else 0.0

    strong = {t for t in toxic if evidence(t) > needed}
    longer = defaultdict(int)
    for t in strong:
        longer[t[:-1]] = max(longer[t[:-1]], toxic[t])
    closed = sorted((t for t in strong if longer[t] < 0.9 * toxic[t]), key=len)
    terms: dict[str, float] = {}
    for t in closed:
        if not any(t[:n] in terms for n in range(1, len(t))):
            rate = (toxic[t] + 0.5) / (n_toxic + 1), (clean.get(t, 0) + 0.5) / (n_clean + 1)
            terms[t] = math.log(rate[0] / rate[1])
    return terms


def fit(docs: DataFrame, labels: DataFrame, *, max_rows: int = TRAINING_ROWS) -> Lexicon:
    """Learn a lexicon from labelled texts.

    ``labels`` holds doc_id and toxic (0 or 1); rows with a null in either, or
    without a text, are left out. ``max_rows`` bounds what is read closely and
    so what reaches the driver: terms in at least 1 % of the toxic texts, which
    are at most a hundred times the terms of one text, and a density per row.
    Without any toxic or any clean text the lexicon is empty."""
    marked = labels.select("doc_id", "toxic").where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    picked = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    group = F.pandas_udf(lambda texts: texts.map(_group), "long")
    rows = save(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").where("text IS NOT NULL")
                .withColumn("likeness", group("text")).dropDuplicates(["likeness", "toxic"])
                .select("text", "toxic"), "toxicity-training")
    counts = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    n_toxic, n_clean = counts.get(1, 0), counts.get(0, 0)
    if not n_toxic or not n_clean:
        return Lexicon({})
    toxic_rows, clean_rows = rows.where("toxic = 1"), rows.where("toxic = 0")
    toxic = {r["term"]: r["n"] for r in _counted(toxic_rows).where(F.col("n") >= max(3, n_toxic // 100)).collect()}
    clean = {r["term"]: r["n"] for r in _counted(clean_rows, frozenset(toxic)).collect()}
    terms = chosen_terms(toxic, clean, n_toxic, n_clean)
    if not terms:
        return Lexicon({}, offset=-3.0)
    # harmless words that begin with a term: those of clean texts only
    begun = F.pandas_udf(lambda texts: texts.map(lambda t: [
        w + " " for w in set(folded(t).split()) if any((w + " ")[:k] in terms for k in range(1, len(w) + 2))]), "array<string>")
    words = (rows.select("toxic", F.explode(begun("text")).alias("word")).groupBy("word")
             .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")))
    harmless = [r["word"] for r in words.where("toxic = 0 AND n >= 3").orderBy(F.desc("n"), "word").limit(10_000).collect()]
    lexicon = Lexicon(terms, tuple(w for w in harmless if w not in terms))
    density = F.pandas_udf(lambda texts: texts.map(Matcher(lexicon).density), "double")
    seen = rows.select(density("text").alias("x"), "toxic").toPandas()
    slope, offset = _logistic(seen["x"].to_numpy(), seen["toxic"].to_numpy())
    return Lexicon(terms, lexicon.exceptions, slope, offset)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of P(y = 1 | x), with a weak pull towards 0, by Newton's method."""
    a = np.stack([x, np.ones(len(x))], 1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        step = np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + 0.05 * np.eye(2), a.T @ (y - p) - 0.05 * w)
        w += step
        if abs(step).max() < 1e-8:
            break
    return float(max(w[0], 0.0)), float(w[1])


def scores(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row of ``docs``.

    Null texts count as empty and get the score of a text without terms. Rows
    with null or repeated ids keep a row each; other columns aren't read."""
    import pickle
    data = pickle.dumps((lexicon.terms, lexicon.exceptions, lexicon.slope, lexicon.offset))
    rows = docs.select("doc_id", "text")

    def run(batches):
        matcher = per_process(data, _matcher)
        for batch, text in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([matcher.score(t) for t in text.to_pylist()], pa.float64())], ["doc_id", "score"])

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def _matcher(data: bytes) -> Matcher:
    import pickle
    return Matcher(Lexicon(*pickle.loads(data)))


def without_toxic(docs: DataFrame, lexicon: Lexicon, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs``, with their columns, that score below ``threshold``."""
    import pickle
    data = pickle.dumps((lexicon.terms, lexicon.exceptions, lexicon.slope, lexicon.offset))
    at = docs.columns.index("text")

    def run(batches):
        matcher = per_process(data, _matcher)
        for batch in batches:
            clean = [matcher.score(t or "") < threshold for t in batch.column(at).to_pylist()]
            yield batch.filter(pa.array(clean, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
