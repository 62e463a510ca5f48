"""Tell the language of texts with a small convolutional network over bytes.

Filters of several widths slide over windows of 256 bytes; each keeps its highest answer, and
a softmax over these names the language.  The network is trained in numpy on a bounded sample
of labelled texts.  A filter over single bytes is a table of weights, so applying it comes
down to adding rows of tables, here joined for two bytes at a time.  Every window of a text
is read, and the text gets the mean of their answers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duosync.llm.labelled_samples import held_out, sample_per_label
from duosync.llm.word_hashes import blocks_of, text_buffers
from duosync.sources.files import read_table

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
TEXTS_PER_LANGUAGE = 1500
SAMPLE_CHARS = 1024
UNKNOWN = "und"
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


class ByteNetwork:
    """``weights[w][j]`` holds each filter's answer to every byte at place j of its width."""

    def __init__(self, languages: list[str], seed: int = 7) -> None:
        draw = np.random.RandomState(seed)
        self.languages = languages
        self.weights = [draw.normal(0, 0.3, (width, 256, FILTERS)).astype(np.float32) for width in WIDTHS]
        self.out = draw.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    def fit(self, windows: np.ndarray, labels: np.ndarray, steps: int = 700, batch: int = 96, seed: int = 11) -> None:
        """Train by Adam on rows of bytes with the index of their language."""
        draw = np.random.RandomState(seed)
        parts = [*self.weights, self.out, self.bias]
        means, squares = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
        filters = np.arange(FILTERS)
        for step in range(1, steps + 1):
            chosen = draw.randint(0, len(windows), batch)
            bytes_, wanted = windows[chosen], labels[chosen]
            rows = np.arange(batch)
            peaks, places = [], []
            for weight in self.weights:
                span = WINDOW - len(weight) + 1
                answers = sum(weight[j][bytes_[:, j:j + span]] for j in range(len(weight)))
                places.append(answers.argmax(axis=1))
                peaks.append(answers.max(axis=1))
            pooled = np.tanh(np.concatenate(peaks, axis=1))
            wrong = _softmax(pooled @ self.out + self.bias)
            wrong[rows, wanted] -= 1
            wrong /= batch
            back = (wrong @ self.out.T) * (1 - pooled ** 2)
            slopes = []
            for k, weight in enumerate(self.weights):
                slope = np.zeros_like(weight)
                for j in range(len(weight)):
                    np.add.at(slope[j], (bytes_[rows[:, None], places[k] + j], filters[None, :]), back[:, k * FILTERS:(k + 1) * FILTERS])
                slopes.append(slope)
            rate = 0.02 * (1 - step / (steps + 1))
            for part, slope, mean, square in zip(parts, [*slopes, pooled.T @ wrong, wrong.sum(axis=0)], means, squares):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope ** 2 - square)
                part -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)

    def tables(self) -> list[list[np.ndarray]]:
        """Each width's weights as tables over pairs of bytes, and one over the last byte of an odd width."""
        return [[(w[j][:, None, :] + w[j + 1][None, :, :]).reshape(1 << 16, FILTERS) if j + 1 < len(w) else w[j]
                 for j in range(0, len(w), 2)] for w in self.weights]

    def answer(self, windows: np.ndarray, tables: list[list[np.ndarray]]) -> np.ndarray:
        """The probability of each language for rows of bytes."""
        pairs = windows[:, :-1].astype(np.int32) * 256 + windows[:, 1:]
        peaks = []
        for width, parts in zip(WIDTHS, tables):
            span = WINDOW - width + 1
            answers = np.take(parts[0], pairs[:, :span], axis=0)
            for k, part in enumerate(parts[1:], 1):
                source = pairs if len(part) > 256 else windows
                answers += np.take(part, source[:, 2 * k:2 * k + span], axis=0)
            peaks.append(answers.max(axis=1))
        return _softmax(np.tanh(np.concatenate(peaks, axis=1)) @ self.out + self.bias)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def _windows(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All windows of some texts, padded with zeros, and the text that each belongs to."""
    counts = -(-np.diff(at) // WINDOW)
    text = np.repeat(np.arange(len(counts)), counts)
    number = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    begin = at[:-1][text] + number * WINDOW
    place = begin[:, None] + np.arange(WINDOW)
    inside = place < at[1:][text][:, None]
    padded = _LOWER[data[np.minimum(place, len(data) - 1)]] if len(data) else np.zeros(place.shape, np.uint8)
    return np.where(inside, padded, 0).astype(np.uint8), text


def train(labelled: DataFrame) -> ByteNetwork:
    """A network for the languages of ``labelled`` (``doc_id, text, lang``), from a part of at most 1,500 texts each."""
    places = F.greatest(F.lit(1), F.char_length("text") - SAMPLE_CHARS)
    begin = (F.pmod(F.xxhash64("doc_id"), places) + 1).cast("int")
    sample = sample_per_label(labelled.where(F.length("text") > 0), "lang", TEXTS_PER_LANGUAGE)
    rows = sample.select("lang", F.substring("text", begin, F.lit(SAMPLE_CHARS))).orderBy("doc_id").collect()
    network = ByteNetwork(sorted({lang for lang, _ in rows}))
    if len(network.languages) > 1:
        at, data = text_buffers(pa.array([text for _, text in rows], pa.string()))
        windows, text = _windows(data, at)
        index = {lang: i for i, lang in enumerate(network.languages)}
        labels = np.array([index[lang] for lang, _ in rows])[text]
        network.fit(windows, labels)
    return network


def _answers(texts: pa.Array, network: ByteNetwork, tables: list[list[np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The number of each text's language, or that of none, and its mean probability."""
    none = len(network.languages)
    at, data = text_buffers(texts)
    best, score = np.full(len(texts), none), np.zeros(len(texts))
    for first, last in blocks_of(at, WINDOW * 512) if none else ():
        total = np.zeros((last - first, none))
        # A text longer than a block is read in parts as well.
        for begin in range(at[first], at[last], WINDOW * 4096):
            edges = np.clip(at[first:last + 1], begin, begin + WINDOW * 4096)
            windows, text = _windows(data, edges)
            np.add.at(total, text, network.answer(windows, tables) * np.minimum(np.diff(edges), WINDOW)[text][:, None])
        best[first:last] = total.argmax(axis=1)
        score[first:last] = total.max(axis=1) / np.maximum(total.sum(axis=1), 1e-9)
    lettered = pc.match_substring_regex(texts, r"\pL").fill_null(False).to_numpy(zero_copy_only=False)
    return np.where(lettered, best, none), np.where(lettered, score, 0.0)


def identify(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """The language of every text, from its bytes alone.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read.  A text that is null or has
    no letter is ``und`` with score 0, and so is every text if the network knows no language; if
    it knows one, that is the answer.  Returns ``doc_id, lang_pred, score``; the score is the
    mean probability of the language over the text's windows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        tables, names = net.tables(), np.array([*net.languages, UNKNOWN], object)
        for batch in batches:
            best, score = _answers(batch.column(1), net, tables)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names[best], pa.string()), pa.array(score)],
                                             ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, "doc_id long, lang_pred string, score double")


def in_known_language(docs: DataFrame, network: ByteNetwork, least_score: float) -> DataFrame:
    """``docs`` with its own columns, without texts of no language or one less certain than ``least_score``.

    Each row is judged by its own text; null texts and those without letters go.  A network that
    knows no language, since nothing was labelled, cannot tell: then all rows stay.
    """
    if not network.languages:
        return docs
    shared, place = docs.sparkSession.sparkContext.broadcast(network), docs.columns.index("text")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        tables = net.tables()
        for batch in batches:
            best, score = _answers(batch.column(place), net, tables)
            yield batch.filter(pa.array((best < len(net.languages)) & (score >= least_score)))

    return docs.mapInArrow(read, docs.schema)


def trained_on_two_thirds(docs: DataFrame) -> ByteNetwork:
    """A network that has seen no label of the held-out third of ``docs``."""
    return train(docs.where(~held_out()).select("doc_id", "text", "lang"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every one of ``documents``; a third of their labels is held out to measure it."""
    docs = read_table(spark, root, "documents")
    return identify(docs, trained_on_two_thirds(docs)).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
