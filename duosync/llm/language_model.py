"""Score whole texts with a language model learned from the corpus itself.

Two things are learned.  *Counts* of every word of every training text give each word its share;
they are kept in a table as large as the vocabulary.  A *gated recurrent network* tells from all that
came before which class of words is next, and which of the frequent words.  A rare word's share of its
class, those with the same ending, comes from the counts.  Probabilities add up to one, unknown
words included.

Frequent words are looked up in a table of bounded size that every task has.  What it lacks, a small
part of all tokens, is asked of the full table in one join.

The network is fitted to all training texts by several trainers at once, each on texts of its own,
whose weights are averaged after every round.  Their number grows with the square root of the corpus.
The rounds share out the texts; where that leaves a trainer less than ``TOKENS_PER_TRAINER`` tokens a
round, rounds read texts again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duosync.llm import gated_network as network
from duosync.llm.word_hashes import Powers, bytes_outside, text_buffers, word_blocks
from duosync.session import cut_lineage
from duosync.sources.files import read_table

IN_WORD = bytes_outside((0x09, 0x0D), (0x20, 0x20))
END = 0
KNOWN_WORDS = 1 << 18
TOKENS_AT_ONCE = 2_000_000
TOKENS_PER_TRAINER = 1 << 16
TOKENS_PER_LANE = 3600
ROUNDS = 4
RATE = 0.02
_LOWER = np.arange(256)
_LOWER[ord("A"):ord("Z") + 1] += 32


class Texts(NamedTuple):
    """Texts ``first`` to ``last`` of a column: text i has ``tokens[bounds[i]:bounds[i + 1]]``, the end included."""

    first: int
    last: int
    tokens: np.ndarray
    bounds: np.ndarray


def endings(tokens: np.ndarray) -> np.ndarray:
    return tokens & (network.ENDINGS - 1)


def tokens_of(texts: pa.Array, powers: Powers) -> Iterator[Texts]:
    """The tokens of all texts as numbers: a hash of the word whose last bits stand for its last two bytes."""
    at, data = text_buffers(texts)
    first, held = 0, []
    for block in word_blocks(texts, IN_WORD, powers):
        begin, end = block.begin + at[block.first], block.end + at[block.first]
        last = 31 * _LOWER[data[end - 1]] + np.where(end - begin > 1, 7 * _LOWER[data[np.maximum(end - 2, 0)]], 0)
        words = block.words.view(np.int64) & -network.ENDINGS | last % network.ENDINGS
        held.append((np.insert(words, block.bounds[1:], END), np.diff(block.bounds) + 1))
        upto = block.first + len(block.bounds) - 1
        if sum(len(t) for t, _ in held) >= TOKENS_AT_ONCE or upto == len(texts):
            sizes = np.concatenate([n for _, n in held])
            yield Texts(first, upto, np.concatenate([t for t, _ in held]), np.concatenate([[0], np.cumsum(sizes)]))
            first, held = upto, []


def token_counts(texts: DataFrame) -> DataFrame:
    """``token, n``: how often each token occurs in the column ``text``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            for part in tokens_of(batch.column(0), powers):
                token, n = np.unique(part.tokens, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(token), pa.array(n)], ["token", "n"])

    return texts.select("text").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


class Vocabulary(NamedTuple):
    """What every task knows of the counts.

    ``tokens`` are the most frequent ones in rising order, ``n`` their counts and ``symbols`` what the
    network knows them as.  ``room[e]`` is the number of tokens with ending e and without a symbol of
    their own, plus one for each distinct one and for all unknown ones together.
    """

    tokens: np.ndarray
    n: np.ndarray
    symbols: np.ndarray
    room: np.ndarray
    n_tokens: int
    n_distinct: int

    def find(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count and symbol of each token; a count of 0 where only the full table can tell."""
        if not len(self.tokens):
            return np.zeros(len(tokens), np.int64), network.WORDS + endings(tokens)
        at = np.minimum(np.searchsorted(self.tokens, tokens), len(self.tokens) - 1)
        known = self.tokens[at] == tokens
        return np.where(known, self.n[at], 0), np.where(known, self.symbols[at], network.WORDS + endings(tokens))

    def shares(self) -> np.ndarray:
        """The count of each symbol of the network."""
        own = self.symbols < network.WORDS
        counts = np.zeros(network.SYMBOLS)
        counts[self.symbols[own]] = self.n[own]
        counts[network.WORDS:] = self.room
        return counts


def vocabulary_of(counts: DataFrame, most: int = KNOWN_WORDS) -> Vocabulary:
    """The frequent part of ``counts``: all tokens above a count that at most ``most`` exceed."""
    # Eight steps for each doubling of the count, so few groups whatever the corpus.
    step = F.ceil(F.log2("n") * 8)
    steps = sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True)
    size, least = 0, None
    for r in steps:
        size += r["count"]
        if size > most:
            break
        least = r["step"]
    found = counts.where(F.lit(False) if least is None else step >= least).toArrow()
    tokens, n = (found.column(c).to_numpy() for c in ("token", "n"))
    order = np.lexsort((tokens, -n))
    symbols = network.WORDS + endings(tokens)
    symbols[order[:network.WORDS]] = np.arange(min(len(order), network.WORDS))

    room, totals = np.ones(network.ENDINGS), np.zeros(2, np.int64)
    for r in counts.groupBy(F.col("token").bitwiseAND(F.lit(network.ENDINGS - 1)).alias("ending")).agg(
            F.sum("n").alias("n"), F.count(F.lit(1)).alias("distinct")).collect():
        room[r["ending"]] += r["n"] + r["distinct"]
        totals += r["n"], r["distinct"]
    own = symbols < network.WORDS
    room -= np.bincount(endings(tokens[own]), n[own] + 1, network.ENDINGS)
    order = np.argsort(tokens)
    return Vocabulary(tokens[order], n[order], symbols[order], room, int(totals[0]), int(totals[1]))


def _mean_weights(trained: DataFrame, trainers: int) -> np.ndarray:
    """The mean of all trainers' weights, each counted by the tokens it read; taken in two steps."""
    def mean(group: pa.Table) -> pa.Table:
        size = np.array(group.column("size"), np.float64)
        total = sum(s * np.frombuffer(w, np.float32) for s, w in zip(size, group.column("weights").to_pylist()))
        return pa.table({"trainer": group.column("trainer")[:1], "size": [int(size.sum())],
                         "weights": pa.array([(total / size.sum()).astype(np.float32).tobytes()], pa.binary())})

    schema = "trainer int, size long, weights binary"
    some = trained.groupBy((F.col("trainer") % math.isqrt(trainers)).alias("of")).applyInArrow(mean, schema)
    return np.frombuffer(some.groupBy().applyInArrow(mean, schema).first()["weights"], np.float32)


def _training(known: Vocabulary, weights: np.ndarray, rate: float):
    def train(group: pa.Table) -> pa.Table:
        trainer, powers, size = network.Trainer(weights, rate), Powers(), 0
        for texts in tokens_of(group.column("text").combine_chunks(), powers):
            # With more to read, steps are taken over more texts at once rather than more often.
            width = min(256, max(32, len(texts.tokens) // TOKENS_PER_LANE))
            trainer.read(known.find(texts.tokens)[1], texts.bounds, width)
            size += len(texts.tokens)
        return pa.table({"trainer": group.column("trainer")[:1], "size": [size],
                         "weights": pa.array([trainer.flat.tobytes()], pa.binary())})
    return train


def trained_network(texts: DataFrame, known: Vocabulary) -> np.ndarray:
    """Weights fitted to the next tokens of all ``texts`` (``doc_id, text``)."""
    weights = network.untrained(known.shares())
    trainers = math.ceil(math.sqrt(known.n_tokens / (4 * TOKENS_PER_TRAINER)))
    part = max(1 / ROUNDS, trainers * TOKENS_PER_TRAINER / max(1, known.n_tokens))
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit("round")), 33) / F.lit(float(1 << 31))
    for n in range(ROUNDS if trainers else 0):
        # Each round begins where the one before would end if it read no text again.
        chosen = texts.where(F.pmod(draw + n / ROUNDS, F.lit(1.0)) < part).select(
            F.pmod(F.xxhash64("doc_id", "text", F.lit(n)), F.lit(trainers)).cast("int").alias("trainer"), "text")
        trained = cut_lineage(chosen.groupBy("trainer").applyInArrow(
            _training(known, weights, RATE / (n + 1)), "trainer int, size long, weights binary"))
        if not trained.isEmpty():
            weights = _mean_weights(trained, trainers)
    return weights


def _scored(docs: DataFrame, known: Vocabulary, weights: np.ndarray) -> DataFrame:
    """Everything about each text but the counts of the tokens in ``asked``, which tasks do not know."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, log_room = Powers(), np.log10(known.room)
        for batch in batches:
            for part in tokens_of(batch.column("text"), powers):
                n, symbols = known.find(part.tokens)
                starts, size = part.bounds[:-1], np.diff(part.bounds)
                share, rare = np.log10(n + 1), symbols >= network.WORDS
                said = network.log_probabilities(weights, symbols, part.bounds) / math.log(10)
                said = said + np.where(rare, share - log_room[endings(part.tokens)], 0)
                asked = n == 0
                ends = np.concatenate([[0], np.cumsum(np.add.reduceat(asked.astype(np.int64), starts))]).astype(np.int32)
                rows = batch.slice(part.first, part.last - part.first)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("learned"), pa.array(size), pa.array(size - np.diff(ends)),
                     pa.array(np.add.reduceat(share, starts) - size * math.log10(known.n_tokens + known.n_distinct + 1)),
                     pa.array(np.add.reduceat(said, starts)), pa.ListArray.from_arrays(ends, part.tokens[asked])],
                    ["doc_id", "learned", "n_tokens", "n_known", "base_score", "score", "asked"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(score, f"doc_id {kind}, learned boolean, n_tokens long, n_known long, base_score double, "
                                  "score double, asked array<long>")


def score_texts(docs: DataFrame, learn: Column, known_words: int = KNOWN_WORDS) -> DataFrame:
    """The log10 probability of every whole text under a model of the rows where ``learn`` holds.

    ``docs`` needs ``doc_id`` and ``text``; other columns are read by ``learn`` only.  Tokens are what
    ASCII white space separates, with A-Z in lower case, and one end for each text; so an empty or
    null text has one token.  Rows that repeat are scored, and learned from, one by one.  Nothing to
    learn from leaves all words unknown.

    Returns ``doc_id, learned, n_tokens, n_known, train_tokens, base_score, score``: ``n_known`` tokens
    occur in what was learned from, ``train_tokens`` is its size, and ``base_score`` the probability
    by word counts alone, each plus one.  ``known_words`` bounds the table that every task holds; it
    does not change the counts.
    """
    rows = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learned"))
    counts = cut_lineage(token_counts(rows.where("learned")))
    known = vocabulary_of(counts, known_words)
    weights = trained_network(rows.where("learned").select("doc_id", "text"), known)
    scored = cut_lineage(_scored(rows, known, weights)).withColumn("row", F.monotonically_increasing_id())
    answers = (scored.select("row", F.explode("asked").alias("token")).join(counts, "token").groupBy("row")
               .agg(F.sum(F.log10(F.col("n") + 1)).alias("share"), F.count(F.lit(1)).alias("found")))
    share = F.coalesce("share", F.lit(0.0))
    return scored.join(answers, "row", "left").select(
        "doc_id", "learned", "n_tokens", (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(known.n_tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + share).alias("base_score"), (F.col("score") + share).alias("score"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """The probability of all ``documents``, of which one in seven is held out from learning."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2
    return score_texts(read_table(spark, root, "documents"), ~held_out).select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
