"""Score texts for toxicity by clauses, with a weighted grammar of finite-state transducers.

Words become symbols: insults, threats, targets, negations, reporting verbs and the rest.
Small transducers read the symbols of a clause from left to right, each knowing one thing: a
threat needs a target behind it, a target before an insult makes it worse, a negation before
it or a report around it takes most of it away.  Composed, they give each match a weight, and
a text's score follows from the sum over its clauses.

Insults are learned from labelled texts: whole words, and beginnings of longer words, that
toxic texts have and others hardly do.  How the sums translate into a probability is fitted on
the same bounded sample.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duosync.llm.labelled_samples import held_out, sample_per_label
from duosync.session import cut_lineage
from duosync.sources.files import read_table

TEXTS_PER_LABEL = 2000
LEAST_SHARE, LEAST_RATIO, MOST_TERMS = 0.015, 10, 200
PREFIX_CHARS = (4, 12)
THREAT_WEIGHT = 3.0
# Words of English, German, French and Spanish that change what an insult near them means.
TARGETS = "you your you're he she they du dich dir ihr sie er tu te toi vous il elle tú usted ustedes él ella".split()
NEGATIONS = "not no never isn't aren't wasn't don't nicht kein keine nie pas jamais aucun nunca jamás ningún".split()
REPORTS = "said says called wrote quoted sagte schrieb nannte dit disait appelé dijo llamó escribió".split()
THREATS = "kill hurt burn destroy töten umbringen verletzen tuer frapper brûler matar golpear quemar".split()
LETTER = r"[^\W\d_]"

# A transducer takes a state and a symbol and gives the next state and a factor for the symbol's weight.
Transducer = Callable[[int, str], tuple[int, float]]


def _after(cue: str, reach: int, factor: float) -> Transducer:
    """Multiplies matches by ``factor`` up to ``reach`` words after a ``cue``."""

    def step(left: int, symbol: str) -> tuple[int, float]:
        if symbol == cue:
            return reach, 1.0
        return max(0, left - 1), factor if left and symbol in ("insult", "threatened") else 1.0

    return step


def _threat(left: int, symbol: str) -> tuple[int, float]:
    """Lets a target count as threatened only within three words after a threat."""
    if symbol == "threat":
        return 3, 1.0
    return max(0, left - 1), 1.0 if left or symbol != "threatened" else 0.0


def compose(*parts: Transducer) -> Callable[[tuple[int, ...], str], tuple[tuple[int, ...], float]]:
    """One transducer that runs all ``parts`` side by side and multiplies their factors."""
    known: dict = {}

    def step(states: tuple[int, ...], symbol: str) -> tuple[tuple[int, ...], float]:
        if (states, symbol) not in known:
            moves = [part(state, symbol) for part, state in zip(parts, states)]
            known[states, symbol] = tuple(m[0] for m in moves), float(np.prod([m[1] for m in moves]))
        return known[states, symbol]

    return step


PARTS = (_threat, _after("target", 3, 1.5), _after("negation", 3, 0.3), _after("report", 12, 0.5))


class Grammar:
    """``insults`` maps words, and beginnings of longer words marked by ``*``, to weights."""

    def __init__(self, insults: dict[str, float]) -> None:
        self.insults = insults
        self.symbols = {word: kind for kind, words in (("threat", THREATS), ("report", REPORTS), ("negation", NEGATIONS), ("target", TARGETS)) for word in words}
        terms = [re.escape(t[:-1]) + f"(?={LETTER})" if t[-1] == "*" else re.escape(t) + f"(?!{LETTER})" for t in sorted(insults, key=len, reverse=True)]
        terms += [re.escape(t) + f"(?!{LETTER})" for t in THREATS]
        self.trigger = re.compile(f"(?<!{LETTER})(?:{'|'.join(terms)})")
        self.step = compose(*PARTS)
        self.lengths = sorted({len(t) - 1 for t in insults if t[-1] == "*"}, reverse=True)

    def weight(self, word: str) -> float:
        """The weight of an insult, 0 for other words."""
        found = self.insults.get(word, 0.0)
        for n in self.lengths if not found else ():
            found = found or (self.insults.get(word[:n] + "*", 0.0) if len(word) > n else 0.0)
        return found

    def clause(self, text: str) -> float:
        """The weight of all matches in one clause."""
        total, states = 0.0, (0,) * len(PARTS)
        for word in re.findall(rf"{LETTER}+(?:'{LETTER}+)?", text):
            weight, symbol = self.weight(word), self.symbols.get(word, "word")
            if symbol == "target":
                total += THREAT_WEIGHT * self.step(states, "threatened")[1]
            states, factor = self.step(states, "insult" if weight else symbol)
            total += weight * factor
        return total

    def text(self, text: str) -> float:
        """The weight of all clauses that have an insult or a threat."""
        text = text.lower()
        total, upto = 0.0, 0
        for match in self.trigger.finditer(text):
            if match.start() < upto:
                continue
            begin = max(text.rfind(mark, upto, match.start()) for mark in ".!?;\n") + 1
            end = CLAUSE_END.search(text, match.end())
            begin, upto = max(begin, upto), end.start() if end else len(text)
            total += self.clause(text[begin:upto])
        return total


CLAUSE_END = re.compile(r"[.!?;\n]")


def _covers(term: str, other: str) -> bool:
    """Whether ``term`` matches every word that ``other`` matches; a whole word matches only itself."""
    return term[-1] == "*" and other != term and other.startswith(term[:-1]) and len(other) >= len(term)


def learn_insults(labelled: DataFrame) -> dict[str, float]:
    """Words and beginnings of words by their weight in toxic texts, from ``doc_id, text, toxic``.

    A term counts from 1.5 % of the toxic texts on, if it is ten times as frequent there as elsewhere.
    Of terms that match the same words, the most telling one stays.
    """
    sizes = dict(labelled.groupBy("toxic").count().collect())
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1)))
    low, high = PREFIX_CHARS
    last = F.least(F.lit(high), F.length("word") - 1)
    beginnings = F.when(last >= low, F.transform(F.sequence(F.lit(low), last), lambda n: F.concat(F.substring("word", F.lit(1), n), F.lit("*"))))
    terms = (labelled.select("doc_id", "toxic", F.explode(words).alias("word"))
             .select("doc_id", "toxic", F.explode(F.concat(F.array("word"), F.coalesce(beginnings, F.array().cast("array<string>")))).alias("term"))
             .distinct().groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")))
    ratio = (F.col("toxic") / max(1, toxic)) / ((F.col("clean") + 0.5) / (clean + 1))
    found = (terms.where((F.col("toxic") >= max(2.0, LEAST_SHARE * toxic)) & (ratio >= LEAST_RATIO))
             .select("term", F.log(ratio).alias("weight"), "toxic")
             .orderBy(F.desc(F.col("toxic") * F.col("weight")), "term").limit(20 * MOST_TERMS).collect())
    chosen: dict[str, float] = {}
    for term, weight, _ in found:
        if len(chosen) < MOST_TERMS and not any(_covers(c, term) or _covers(term, c) for c in chosen):
            chosen[term] = weight
    return chosen


def clause_weights(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """``doc_id, weight, n_words`` of every text."""
    insults = docs.sparkSession.sparkContext.broadcast(grammar.insults)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Grammar(insults.value)
        for batch in batches:
            texts = [text.as_py() or "" for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(own.text, texts), pa.float64()), pa.array((t.count(" ") + 1 for t in texts), pa.int64())],
                ["doc_id", "weight", "n_words"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, "doc_id long, weight double, n_words long")


def _features(weight, n_words, log1p):
    return [log1p(weight), log1p(100 * weight / (n_words + 20))]


def fit_scale(weights: np.ndarray, n_words: np.ndarray, toxic: np.ndarray) -> list[float]:
    """Logistic regression of the label on a text's clause weight, in all and per word; both classes count alike."""
    x = np.column_stack([np.ones(len(weights)), *_features(weights, n_words, np.log1p)])
    share = np.where(toxic == 1, 0.5 / max(1, (toxic == 1).sum()), 0.5 / max(1, (toxic == 0).sum()))
    factors = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ factors))
        slope = x.T @ (share * (toxic - p)) - 1e-3 * factors
        bend = (x * (share * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(3)
        factors += np.linalg.solve(bend, slope)
    return factors.tolist()


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The probability that each text is toxic.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` has ``toxic`` (0, 1 or null for unknown) for
    some ``doc_id``; other columns are not read.  At most about 2,000 texts of each label are learned from.  Null and
    empty texts get the score of a text without a matching clause; without labels of both kinds
    every score is 0.5.  Returns ``doc_id, score, predicted`` (1 from a score of 0.7 on).
    """
    # About 4,000 rows at most, whatever the number of labels.
    chosen = sample_per_label(labels.select("doc_id", F.col("toxic").cast("long")), "toxic", TEXTS_PER_LABEL)
    sample = cut_lineage(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    grammar = Grammar(learn_insults(sample))
    known = clause_weights(sample, grammar).join(sample.select("doc_id", "toxic"), "doc_id").orderBy("doc_id").toPandas()
    factors = fit_scale(*(known[c].to_numpy(float) for c in ("weight", "n_words", "toxic"))) if known["toxic"].nunique() > 1 else [0.0] * 3
    terms = [F.lit(factors[0]), *(F.lit(k) * x for k, x in zip(factors[1:], _features(F.col("weight"), F.col("n_words"), F.log1p)))]
    return (clause_weights(docs, grammar)
            .withColumn("score", 1 / (1 + F.exp(-(terms[0] + terms[1] + terms[2]))))
            .select("doc_id", "score", (F.col("score") >= 0.7).cast("int").alias("predicted")))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every one of ``documents``; a third of the labels is held out to measure it."""
    docs = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").where(~held_out())
    return score_toxicity(docs, labels).select("doc_id", held_out().alias("held_out"), "score", "predicted")
