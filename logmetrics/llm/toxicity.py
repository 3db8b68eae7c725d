"""Toxicity scores from a string-kernel support vector machine.

Insults are recognised by their letters in order, even with letters or signs
pushed in between. The kernel of two words counts the letter triples that
both contain as subsequences; a triple weighs less the more it is stretched.
Landmark words (Nyström's method) turn the kernel into a few features, on
which a linear machine is trained. What it has learned folds into one weight
per letter triple, so scoring a word takes a few table look-ups.

Training words come from labelled sentences: a word speaks for toxicity if
many different sentences of toxic documents, and hardly any of others,
contain it. Words of harmless texts that the machine then finds most suspicious
are added as examples, and it learns again. The start of a word counts as a letter, so that the machine also
recognises new forms of a stem. Such a form may turn up in a harmless text by
chance; a document's score therefore adds up the values of all its words, for
its length, and is calibrated on the labelled documents.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logmetrics.llm.common import per_text, split_text_words, stored
from logmetrics.sources import read_table

REACH, DECAY, WIDTH = 6, 0.6, 24  # longest stretch of a triple, weight per letter, letters per window
LANDMARKS = 256
HIGHEST = 4.0  # a word's value counts from 0 up to this
# A text of n different words has the sum of its word values divided by (n + SHORT) ** GROWTH.
SHORT, GROWTH = 50, 0.7
_SPANS = [(a, b) for b in range(2, REACH) for a in range(1, b)]


def _letter_table() -> bytes:
    """Bytes to letters: case and look-alike signs fold together, word
    separators become spaces, everything else a gap ('`', letter 0)."""
    table = bytearray(b"`" * 256)
    for i in range(26):
        table[65 + i] = table[97 + i] = 97 + i
    for sign, letter in zip(b"013457@$!", b"oieastasi"):
        table[sign] = letter
    for space in b" \t\n\r\x0b\x0c|":
        table[space] = 32
    return bytes(table)


LETTERS = _letter_table()
# Bytes to leave out: accents that follow their letter, and all but the first byte of other signs.
_FOLLOWING = bytes(range(0x80, 0xC0)) + b"\xcc\xcd"
# Latin letters with accents, and the letters under them.
PLAIN_LETTERS = {chr(c): letter for c in range(0xC0, 0x180)
                 if (letter := unicodedata.normalize("NFD", chr(c))[0]).isascii()}
_PLAIN = str.maketrans(PLAIN_LETTERS)
_SPACED_OUT = re.compile(rb"(?<![^ ])[a-z](?: +[a-z]){2,}(?![^ ])")


def plain_words(text: str) -> list[bytes]:
    """The words of a text in folded letters, without gaps at their ends.

    Three or more single letters in a row are one word that was spaced out.
    """
    plain = text if text.isascii() else text.translate(_PLAIN)
    letters = plain.encode("utf-8", "surrogatepass").translate(LETTERS, _FOLLOWING)
    return [w.strip(b"`") for w in _SPACED_OUT.sub(lambda m: m[0].replace(b" ", b""), letters).split()]


def windows(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Letter numbers (0 for gaps) in rows of WIDTH, and the word each row belongs to.

    Each word starts with a letter of its own, '{', that marks the start.
    Words longer than a row take several rows that overlap by half.
    """
    parts, owner = [], []
    for i, word in enumerate(b"{" + w for w in words):
        for at in range(0, max(1, len(word) - WIDTH // 2), WIDTH // 2):
            parts.append(word[at:at + WIDTH])
            owner.append(i)
    codes = np.array(parts, dtype=f"S{WIDTH}").view(np.uint8).reshape(-1, WIDTH).astype(np.int32)
    return np.maximum(codes - 96, 0), np.array(owner, dtype=np.int64)


def _triples(codes: np.ndarray):
    """Per allowed stretch: its weight, and the triple number at each position (0 with a gap)."""
    for a, b in _SPANS:
        x, y, z = codes[:, :-b], codes[:, a:a - b], codes[:, b:]
        yield DECAY ** b, np.where((x > 0) & (y > 0) & (z > 0), (x << 10) | (y << 5) | z, 0)


def word_profiles(codes: np.ndarray) -> np.ndarray:
    """Weighted triple counts per row, scaled so that long words don't outweigh short ones."""
    profile = np.zeros((len(codes), 1 << 15), dtype=np.float32)
    rows = np.arange(len(codes))[:, None]
    for weight, triple in _triples(codes):
        np.add.at(profile, (rows, triple), weight)
    profile[:, 0] = 0
    profile *= _scale(codes)[:, None].astype(np.float32)
    return profile


def kernel(codes: np.ndarray, marks: np.ndarray, at_once: int = 256) -> np.ndarray:
    """Kernel values of words (rows of letters) with landmark profiles."""
    return np.concatenate([word_profiles(codes[i:i + at_once]) @ marks.T for i in range(0, len(codes), at_once)])


def _scale(codes: np.ndarray) -> np.ndarray:
    return 1 / np.sqrt(np.maximum((codes > 0).sum(axis=1), 3))


@dataclass
class ToxicityModel:
    """One weight per letter triple, the threshold of a word, and the share of toxic
    documents (``levels``) by what their words add up to (``knots``, ascending)."""

    weights: np.ndarray
    bias: float
    knots: np.ndarray
    levels: np.ndarray

    def word_values(self, words: list[bytes]) -> np.ndarray:
        """The machine's value for each word; above 0 is toxic."""
        codes, owner = windows(words)
        total = np.zeros(len(codes))
        for weight, triple in _triples(codes):
            total += weight * self.weights[triple].sum(axis=1)
        values = np.full(len(words), -np.inf)
        np.maximum.at(values, owner, total * _scale(codes) + self.bias)
        return values

    def valued_words(self, texts: list[str], words_at_once: int = 1 << 18) -> Iterator[dict[bytes, float]]:
        """The different words of each text with their values; each word is valued once per batch."""
        held: list[set[bytes]] = []
        count = 0
        for i, text in enumerate(texts):
            held.append(set(plain_words(text)))
            count += len(held[-1])
            if count >= words_at_once or i == len(texts) - 1:
                words = list(set().union(*held))
                value = dict(zip(words, self.word_values(words).tolist())) if words else {}
                yield from ({w: value[w] for w in own} for own in held)
                held, count = [], 0

    def text_values(self, texts: list[str]) -> list[float]:
        """What the different words of each text add up to, for its length; 0 for a text without words."""
        return [sum(min(v, HIGHEST) for v in own.values() if v > 0) / (len(own) + SHORT) ** GROWTH
                for own in self.valued_words(texts)]

    def suspicious_words(self, texts: list[str], most: int = 3) -> list[list[str]]:
        """The words of each text with the highest values, if these are near the threshold or above."""
        return [[w.decode() for w in sorted(own, key=lambda w: (-own[w], w))[:most] if own[w] > -1]
                for own in self.valued_words(texts)]

    def scores(self, texts: list[str]) -> list[float]:
        """P(toxic) of each text."""
        return np.interp(self.text_values(texts), self.knots, self.levels).tolist()


def _stretched(word: bytes, rng: np.random.Generator) -> bytes:
    """The word with one or two gaps or letters pushed in."""
    for _ in range(rng.integers(1, 3)):
        at = int(rng.integers(1, max(2, len(word))))
        word = word[:at] + (b"`" if rng.random() < 0.7 else bytes([97 + int(rng.integers(26))])) + word[at:]
    return word


def fit_machine(toxic: list[bytes], clean: list[bytes], landmarks: int = LANDMARKS, seed: int = 5) -> ToxicityModel:
    """A linear machine (squared hinge loss) on Nyström features of labelled words."""
    rng = np.random.default_rng(seed)
    bad = toxic + [_stretched(w, rng) for w in toxic for _ in range(6)]
    codes = windows([w[:WIDTH - 1] for w in bad + clean])[0]
    y = np.r_[np.ones(len(bad)), -np.ones(len(clean))]
    picked = np.r_[rng.permutation(len(toxic))[:landmarks // 2],
                   len(bad) + rng.permutation(len(clean))[:landmarks // 2]]
    marks = word_profiles(codes[picked])
    value, vector = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    sound = value > 1e-8 * value.max()
    root = vector[:, sound] / np.sqrt(value[sound])
    x = np.column_stack([kernel(codes, marks) @ root, np.ones(len(y))])
    w = np.zeros(x.shape[1])
    importance = np.where(y > 0, len(y) / len(bad), len(y) / max(len(clean), 1)) / 2
    for _ in range(30):  # Newton steps on the examples inside the margin
        inside = y * (x @ w) < 1
        a = x[inside] * importance[inside, None]
        w = np.linalg.solve(a.T @ x[inside] + 1e-2 * np.eye(len(w)), a.T @ y[inside])
    return ToxicityModel(marks.T @ root @ w[:-1], float(w[-1]), np.zeros(1), np.zeros(1))


def labelled_words(docs: DataFrame, clean_words: int = 6000) -> tuple[list[bytes], list[bytes]]:
    """Words that mark toxic sentences, the most widespread first, and a sample of all others.

    ``docs`` has text and toxic (0 or 1). A word qualifies if toxic documents
    hold it at least 20 times as often as others do, and if at least 5 of
    them do, behind at least 5 different words: the same sentence in many
    copies of one text says little. There is no limit to the number of words
    but the size of ``docs``.
    """
    plain_text = F.lower(F.translate("text", "".join(PLAIN_LETTERS), "".join(PLAIN_LETTERS.values())))
    sentences = docs.select("toxic", F.xxhash64("text").alias("doc"),
                            F.explode(F.split(plain_text, "[.!?\n]+")).alias("sentence"))
    plain = split_text_words(F.regexp_replace("sentence", "[^a-z ]+", ""))
    pairs = F.arrays_zip(plain.alias("word"), F.concat(F.array(F.lit("")), plain).alias("before"))
    words = sentences.select("toxic", "doc", F.inline(pairs)).where("length(word) between 3 and 20")
    bad = F.col("toxic") == 1
    counts = stored(words.groupBy("word").agg(
        F.count_distinct(F.when(bad, F.col("doc"))).alias("bad"), F.count_distinct(F.when(~bad, F.col("doc"))).alias("good"),
        F.count_distinct(F.when(bad, F.col("before"))).alias("contexts")), "word_labels")
    n_bad, n_good = docs.agg(F.count_if(bad), F.count_if(~bad)).first()
    marked = counts.where("bad >= 5 and contexts >= 5").where(
        F.col("bad") * float(n_good + 1) >= 20 * (F.col("good") + 0.5) * float(n_bad + 1))
    toxic = [r["word"].encode() for r in marked.orderBy(F.col("bad").desc(), "word").collect()]
    others = counts.where("good > 0").where(F.col("bad") <= F.col("good"))
    common = others.orderBy(F.col("good").desc(), "word").limit(clean_words // 3)
    random = others.orderBy(F.xxhash64("word"), "word").limit(clean_words)
    return toxic, sorted({r["word"].encode() for r in common.union(random).collect()})


def train(docs: DataFrame, sample: int = 20_000, hard_words: int = 6000) -> ToxicityModel:
    """A calibrated model from labelled documents (text, toxic).

    About ``sample`` documents, chosen by a hash of their text, take part, and
    at most ``hard_words`` suspicious words of harmless ones, the most frequent first.
    Without toxic or without clean examples, every score is the share of toxic ones
    (0.5 without any examples).
    """
    usable = docs.where("text is not null and toxic in (0, 1)")
    part = min(1.0, sample / max(usable.count(), 1))
    chosen = stored(usable.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(part * (1 << 20))), "toxic_labels")
    share = chosen.agg(F.avg("toxic")).first()[0]
    share = 0.5 if share is None else float(share)
    constant = ToxicityModel(np.zeros(1 << 15), 0.0, np.zeros(1), np.array([share]))
    if not 0 < share < 1:
        return constant
    toxic, clean = labelled_words(chosen)
    if not toxic or not clean:
        return constant
    model = fit_machine(toxic, clean)
    harmless = chosen.where("toxic = 0")
    suspects = harmless.select(F.explode(per_text(harmless, model.suspicious_words, "array<string>")).alias("word"))
    hard = suspects.groupBy("word").count().orderBy(F.col("count").desc(), "word").limit(hard_words).collect()
    model = fit_machine(toxic, sorted({r["word"].encode() for r in hard}.union(clean).difference(toxic)))
    values = chosen.select("toxic", per_text(chosen, model.text_values, "double").alias("w"))
    # Only counts per rounded value, at most 1,001 for each of two labels, come back.
    rows = values.groupBy("toxic", F.round(F.least(F.lit(1.0), "w"), 3).alias("w")).count().collect()
    return replace(model, **rising_shares([(r["w"], r["toxic"], r["count"]) for r in rows]))


def rising_shares(counts: list[tuple[float, int, int]]) -> dict[str, np.ndarray]:
    """Isotonic calibration: the share of label 1 as a rising step function of a value.

    ``counts`` has (value, label, rows). Neighbouring values are pooled while
    their shares fall.
    """
    pools: list[list[float]] = []  # lowest value, highest value, rows, rows with label 1
    for value in sorted({v for v, _, _ in counts}):
        n = sum(c for v, _, c in counts if v == value)
        pools.append([value, value, n, sum(c for v, y, c in counts if v == value and y == 1)])
        while len(pools) > 1 and pools[-2][3] * pools[-1][2] >= pools[-1][3] * pools[-2][2]:
            _, high, n, ones = pools.pop()
            pools[-1] = [pools[-1][0], high, pools[-1][2] + n, pools[-1][3] + ones]
    return {"knots": np.array([v for p in pools for v in p[:2]]),
            "levels": np.array([(p[3] + 0.1) / (p[2] + 0.2) for p in pools for _ in range(2)])}


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> Column:
    """The score column of ``docs.text``; null and empty texts score like texts of harmless words."""
    return per_text(docs, model.scores, "double")


def document_toxicity(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """Score and prediction of every document.

    A third of the ids, by their checksum, is held out: its labels are never
    used. Repeated labels of one id count once, as toxic if any says so.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = read_table(spark, folder, "labels").where(~held_out & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max("toxic").alias("toxic"))
    model = train(docs.join(labels, "doc_id").select("text", "toxic"))
    scored = docs.select("doc_id", held_out.alias("held_out"), with_toxicity(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
