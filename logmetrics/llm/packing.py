"""Packing documents into training sequences next to lexically similar ones.

Terms are token ids, and BM25 weighs them by their rarity in the whole corpus.
Each document is filed under rare terms that weigh much in it; documents that
share them lie next to each other in the order of these keys, which is cut
into shards of bounded size. So similar documents tend to meet however large
the corpus is. Windows are filled greedily within a shard: the seed document
comes first, then its best unused neighbours by BM25 over all of its terms. A
document that does not fit is cut, and its rest seeds the next window. The
last open window of a shard is cut into lengths that are powers of two, so no
sequence needs padding.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmetrics.llm.common import stored, workers_find_package
from logmetrics.llm.vocabularies import byte_tokens, tokenizer_file
from logmetrics.sources import read_table

WINDOW = 2048
END_OF_DOCUMENT = 1
SHARD_BYTES = 8 << 20
SHARD_DOCUMENTS = 1 << 14  # of very short texts, a shard holds about this many
KEY_TERMS = 4
PLACE = np.dtype(f"S{4 * KEY_TERMS + 8}")  # the keys of a document and its row number
PLACES_PER_SHARD, MOST_PLACES = 100, 1 << 20
K1, B = 1.2, 0.75
PIECES = ("doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
          "offset bigint, ids binary")


def _counted(major: np.ndarray, minor: np.ndarray, minors: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of two number columns in ascending order, and how often each occurs."""
    short = len(major) and (int(major.max()) + 1) * minors < 1 << 32  # short numbers sort and divide faster
    keys = major.astype(np.uint32 if short else np.int64)
    keys *= minors
    keys += minor.astype(keys.dtype)
    keys.sort()
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return *np.divmod(keys[starts], keys.dtype.type(minors)), np.diff(np.r_[starts, len(keys)])


def _joined(docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens, the document each belongs to, and the documents' lengths."""
    sizes = np.array([len(d) for d in docs])
    return np.concatenate(docs), np.repeat(np.arange(len(docs), dtype=np.int32), sizes), sizes


@dataclass
class CorpusTerms:
    """How many documents of the corpus hold each token (by its id), and their number and mean length."""

    held: np.ndarray
    documents: int
    mean_length: float

    @classmethod
    def of(cls, docs: list[np.ndarray]) -> CorpusTerms:
        tokens, owner, sizes = _joined(docs)
        return cls(np.bincount(_counted(tokens, owner, len(docs))[0]), len(docs), sizes.mean())

    def weights(self, token: np.ndarray, count: np.ndarray, length: np.ndarray) -> np.ndarray:
        """BM25 weights of tokens that occur ``count`` times in documents of these lengths."""
        held = self.held[token]
        rarity = np.log(1 + (self.documents - held + 0.5) / (held + 0.5))
        return rarity * count * (K1 + 1) / (count + K1 * (1 - B + B * length / self.mean_length))

    def keys(self, docs: list[np.ndarray]) -> np.ndarray:
        """KEY_TERMS tokens per document under which similar documents are filed alike.

        Every token draws a fixed random number, and the lowest one divided by
        the squared weight wins. Two documents thus agree on a token the more
        often, the more of their weight they share. Tokens of a single document
        take no part; a document without any other has keys beyond all tokens.
        """
        tokens, owner, sizes = _joined(docs)
        doc, token, count = _counted(owner, tokens, len(self.held))
        shared = self.held[token] > 1
        doc, token, count = doc[shared], token[shared], count[shared]
        result = np.full((len(docs), KEY_TERMS), len(self.held))
        if len(doc):
            strength = self.weights(token, count, sizes[doc]) ** 2
            first = np.flatnonzero(np.r_[True, np.diff(doc) != 0])
            spans = np.diff(np.r_[first, len(doc)])
            draws = np.random.default_rng(3).exponential(size=(KEY_TERMS, len(self.held)))
            for k, draw in enumerate(draws):
                race = draw[token] / strength
                won = race == np.repeat(np.minimum.reduceat(race, first), spans)
                result[doc[won], k] = token[won]
        return result


class LexicalIndex:
    """BM25 postings of one shard: for each token, the documents holding it and their weights.

    Tokens that many documents hold have a row with a weight for every document.
    ``places`` are the documents that the index still covers: all, until ``keep`` drops some.
    """

    def __init__(self, docs: list[np.ndarray], terms: CorpusTerms):
        tokens, owner, sizes = _joined(docs)
        token, doc, count = _counted(tokens, owner, len(docs))
        weight = terms.weights(token, count, sizes[doc]).astype(np.float32)
        held = np.bincount(token)
        common = 16 * held >= max(1, len(docs))
        self.row = np.where(common, np.cumsum(common) - 1, -1)
        self.rows = np.zeros((common.sum(), len(docs)), dtype=np.float32)
        whole = common[token]
        self.rows[self.row[token[whole]], doc[whole]] = weight[whole]
        self.doc, self.weight = doc[~whole], weight[~whole]
        self.ends = np.r_[0, np.cumsum(np.where(common, 0, held))]
        self.docs, self.places = docs, np.arange(len(docs))

    def keep(self, wanted: np.ndarray) -> None:
        """Leave out documents that are not ``wanted`` (a truth value for each document of the shard)."""
        left = wanted[self.places]
        self.places, self.rows = self.places[left], np.compress(left, self.rows, axis=1)
        posted = left[self.doc]
        self.doc, self.weight = (np.cumsum(left) - 1)[self.doc[posted]], self.weight[posted]
        self.ends = np.r_[0, np.cumsum(posted)][self.ends]

    def scores(self, seed: int) -> np.ndarray:
        """The BM25 score of every document in ``places`` for all terms of the seed."""
        row = self.row[self.docs[seed]]
        common = np.zeros(len(self.rows), dtype=np.float32)
        common[row[row >= 0]] = 1
        rare = np.unique(self.docs[seed][row < 0])
        first, held = self.ends[rare], self.ends[rare + 1] - self.ends[rare]
        postings = np.repeat(first - np.cumsum(held) + held, held) + np.arange(held.sum())
        return common @ self.rows + np.bincount(
            self.doc[postings], self.weight[postings], len(self.places)).astype(np.float32)


def pack(docs: list[np.ndarray], window: int = WINDOW,
         terms: CorpusTerms | None = None) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) covering all ids of ``docs``.

    ``terms`` describes the corpus that ``docs`` are part of (default: they are all of it).
    """
    index = LexicalIndex(docs, terms or CorpusTerms.of(docs))
    unused, left = np.ones(len(docs), dtype=bool), len(docs)
    pieces, current, sequence, room, upcoming = [], [], 0, window, 0
    neighbours, rest = None, None  # rest: (document, start) of a document that was cut
    while True:
        if rest is None:
            best = -1
            if current:
                if neighbours is None:
                    if 8 * left < 7 * len(index.places):
                        index.keep(unused)
                    neighbours = _best_first(np.where(unused[index.places], index.scores(current[0][0]), 0))
                best = next((doc for doc in map(index.places.item, neighbours) if unused[doc]), -1)
            if best < 0:
                while upcoming < len(docs) and not unused[upcoming]:
                    upcoming += 1
                if upcoming == len(docs):
                    break
                best = upcoming
            unused[best] = False
            left -= 1
            rest = (best, 0)
        doc, start = rest
        length = min(room, len(docs[doc]) - start)
        current.append((doc, start, length, sequence, window - room))
        room -= length
        rest = (doc, start + length) if start + length < len(docs[doc]) else None
        if room == 0:
            pieces += current
            current, neighbours, room, sequence = [], None, window, sequence + 1
    return pieces + _without_padding(current, sequence)


def _best_first(scores: np.ndarray, at_once: int = 32) -> Iterator[int]:
    """The places of all scores above 0 from the highest down, ties in order of place.

    They are sorted a few at a time, as a window seldom takes many.
    """
    left = np.flatnonzero(scores > 0)
    while len(left):
        values = scores[left]
        if len(left) > at_once:
            chosen = values >= np.partition(values, -at_once)[-at_once]
        else:
            chosen = np.ones(len(left), dtype=bool)
        yield from left[chosen][np.argsort(-values[chosen], kind="stable")].tolist()
        left, at_once = left[~chosen], at_once * 4


def _without_padding(open_window: list[tuple], sequence: int) -> list[tuple[int, int, int, int, int]]:
    """An unfilled window cut into sequences whose lengths are powers of two."""
    left, pieces, offset = sum(p[2] for p in open_window), [], 0
    size = 1 << (left.bit_length() - 1) if left else 0
    for doc, start, length, _, _ in open_window:
        while length:
            step = min(length, size - offset)
            pieces.append((doc, start, step, sequence, offset))
            start, length, offset = start + step, length - step, offset + step
            if offset == size:
                left, offset, sequence = left - size, 0, sequence + 1
                size = 1 << (left.bit_length() - 1) if left else 0
    return pieces


def _to_bytes(ids: np.ndarray) -> bytes:
    """Ids in two bytes each where all fit; else in four, and one byte more to tell them apart."""
    short = ids.astype("<u2")
    return short.tobytes() if np.array_equal(short, ids) else ids.tobytes() + b"\0"


def _from_bytes(data: bytes) -> np.ndarray:
    if len(data) % 2:
        return np.frombuffer(data, "<u4", len(data) // 4)
    return np.frombuffer(data, "<u2").astype("<u4")


def _read_tokens(path: str, rows_at_once: int = 500):
    """Texts to token ids with an end mark. A task's last row has no text but ``held``:
    how many of its texts hold each token."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, end, held = byte_tokens(path), np.array([END_OF_DOCUMENT], dtype="<u4"), np.zeros(0, dtype=np.int64)
        for batch in (b.slice(at, rows_at_once) for b in batches for at in range(0, b.num_rows, rows_at_once)):
            docs = [np.concatenate([tokens.ids(t or ""), end]) for t in batch.column(1).to_pylist()]
            for group in _groups(docs):
                held = _total(held, CorpusTerms.of(group).held)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(map(len, docs), pa.int64()), pa.array(map(_to_bytes, docs), pa.binary()),
                pa.nulls(len(docs), pa.binary())], ["doc_id", "doc_tokens", "tokens", "held"])
        if len(held):
            yield pa.RecordBatch.from_arrays([
                pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()),
                pa.array([held.tobytes()], pa.binary())], ["doc_id", "doc_tokens", "tokens", "held"])
    return run


def _groups(documents: Iterable[np.ndarray], tokens_at_once: int = 1 << 20) -> Iterator[list[np.ndarray]]:
    """The documents of a batch in groups of bounded size, since a batch may hold very many tokens."""
    docs, held = [], 0
    for doc in documents:
        docs.append(doc)
        held += len(doc)
        if held >= tokens_at_once:
            yield docs
            docs, held = [], 0
    if docs:
        yield docs


def _total(held: np.ndarray, more: np.ndarray) -> np.ndarray:
    """The sum of two lists of counts, of which one may be shorter."""
    total = np.zeros(max(len(held), len(more)), dtype=np.int64)
    total[:len(held)] += held
    total[:len(more)] += more
    return total


def _add_holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents hold each token, from the counts of several tasks."""
    held = np.zeros(0, dtype=np.int64)
    for batch in batches:
        for counts in batch.column(0):
            held = _total(held, np.frombuffer(counts.as_py(), np.int64))
    token = np.flatnonzero(held)
    yield pa.RecordBatch.from_arrays([pa.array(token), pa.array(held[token])], ["token", "held"])


def corpus_terms(read: DataFrame) -> CorpusTerms:
    """The terms of the corpus whose rows ``_read_tokens`` made. One number per token comes back."""
    size = read.agg(F.count("doc_tokens"), F.avg("doc_tokens")).first()
    rows = read.where(F.col("held").isNotNull()).select("held").mapInArrow(
        _add_holders, "token bigint, held bigint").groupBy("token").agg(F.sum("held").alias("held")).collect()
    held = np.zeros(max((r["token"] for r in rows), default=0) + 1, dtype=np.int64)
    for token, n in rows:
        held[token] = n
    return CorpusTerms(held, size[0], size[1] or 1.0)


def _with_places(terms: CorpusTerms, borders: np.ndarray):
    """Documents with their place in the order of keys, as bytes that sort like the numbers, and
    their shard: how many ``borders`` lie at or before that place.

    The row number ends the place, so that a large group of copies does not fill one shard.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys = np.concatenate([terms.keys(docs) for docs in _groups(
                    _from_bytes(t.as_py()) for t in batch.column(1))]).astype(">u4")
                row = batch.column(2).to_numpy().astype(">i8").reshape(-1, 1)
                places = np.hstack([keys.view(np.uint8), row.view(np.uint8)]).view(PLACE).ravel()
                shard = np.searchsorted(borders, places, side="right").astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), batch.column(1), pa.array([p.tobytes() for p in places.view(f"V{PLACE.itemsize}")],
                                                               pa.binary()), pa.array(shard)],
                    ["doc_id", "tokens", "place", "shard"])
    return run


def in_shards(tokens: DataFrame, terms: CorpusTerms, shards: int) -> DataFrame:
    """Documents filed by their keys: one partition per shard, sorted, all with about as many documents.

    The borders between shards come from the places of about ``PLACES_PER_SHARD``
    documents per shard, so that keys need not be found twice for all.
    """
    rows = tokens.select("doc_id", "tokens", F.monotonically_increasing_id().alias("row"))
    kind = "doc_id bigint, tokens binary, place binary, shard int"
    borders = np.zeros(0, dtype=PLACE)
    if shards > 1:
        some = rows.where(F.rand(5) < min(PLACES_PER_SHARD * shards, MOST_PLACES) / terms.documents)
        found = some.mapInArrow(_with_places(terms, borders), kind).select("place").toArrow()["place"].to_pylist()
        found = np.sort(np.frombuffer(b"".join(found), dtype=PLACE))
        borders = found[np.arange(1, shards) * len(found) // shards] if len(found) else borders
    return rows.mapInArrow(_with_places(terms, borders), kind).repartitionById(
        shards, "shard").sortWithinPartitions("place")


def _pack_shards(terms: CorpusTerms, shard_tokens: int):
    """Packs documents in the order they come, in shards of one to two times ``shard_tokens``
    (or less, if there are no more). Very short documents count as longer, which bounds their number."""
    least = shard_tokens // SHARD_DOCUMENTS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 32
        names, docs, held, cut = [], [], 0, 0  # cut: documents that fill the first shard
        for batch in batches:
            for name, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                names.append(name)
                docs.append(_from_bytes(data))
                held += max(len(docs[-1]), least)
                if not cut and held >= shard_tokens:
                    cut, held = len(docs), 0
                elif cut and held >= shard_tokens:
                    sequence = yield from _packed(names[:cut], docs[:cut], terms, sequence)
                    names, docs, held, cut = names[cut:], docs[cut:], 0, len(docs) - cut
        if docs:
            yield from _packed(names, docs, terms, sequence)
    return run


def _packed(names: list, docs: list[np.ndarray], terms: CorpusTerms, first: int):
    """Batches of the pieces of one shard, whose sequences count from ``first``; returns the next number."""
    pieces = pack(docs, terms=terms)
    for at in range(0, len(pieces), 4096):
        part = pieces[at:at + 4096]
        doc, start, length, sequence, offset = zip(*part)
        yield pa.RecordBatch.from_arrays([
            pa.array([names[d] for d in doc], pa.int64()), pa.array(start, pa.int64()),
            pa.array(length, pa.int64()), pa.array([len(docs[d]) for d in doc], pa.int64()),
            pa.array([first + s for s in sequence], pa.int64()), pa.array(offset, pa.int64()),
            pa.array([docs[d][s:s + n].tobytes() for d, s, n, _, _ in part], pa.binary())],
            ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
    return first + pieces[-1][3] + 1


def pack_documents(docs: DataFrame, tokenizer: str | None = None, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The pieces of all training sequences, with their token ids.

    Every document contributes its ids and one end mark; a null or empty text
    is the mark alone. Repeated rows are packed as often as they occur.
    ``ids`` holds unsigned little-endian 32-bit integers. A shard has about
    ``shard_bytes`` of text, or ``SHARD_DOCUMENTS`` very short texts.
    """
    path = tokenizer or tokenizer_file("byte_bpe_50k.json")
    workers_find_package(docs.sparkSession)
    size, rows = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count(F.lit(1))).first()
    by_size = max(1, -(-size // shard_bytes))
    shards = max(by_size, -(-rows // SHARD_DOCUMENTS))
    read = stored(docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        _read_tokens(path), "doc_id bigint, doc_tokens bigint, tokens binary, held binary"), "tokens")
    terms = corpus_terms(read)
    shard_tokens = max(1, int(terms.documents * terms.mean_length / by_size))
    return in_shards(read.where(F.col("tokens").isNotNull()), terms, shards).select("doc_id", "tokens").mapInArrow(
        _pack_shards(terms, shard_tokens), PIECES)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its ids."""
    return pack_documents(read_table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
