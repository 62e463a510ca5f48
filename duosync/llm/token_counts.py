"""Count the tokens of texts at every prefix, for byte-pair vocabularies of word pieces.

A text's last token is the one piece that fits both the end of the text and the last token
before it; two tokens fit if merging their joint text gives these two again.  So the last
token and the token count of a prefix follow from those of shorter prefixes, and one pass
over a text yields the exact count at each of its characters.  Whether a text is over a
limit, and where it must end to be within it, is then looked up, not encoded again.

No piece has a space after another character, hence words can be counted one by one, and
each distinct word is worked out once and remembered with the counts of its prefixes.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator, Sequence
from math import inf
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duosync.llm.word_hashes import blocks_of, text_buffers
from duosync.sources.files import read_table

SPACE = "▁"
WORDS_REMEMBERED = 1_000_000
CHARS_REMEMBERED = 32_000_000
TEXT_BYTES = 8 << 20


def read_pieces(model_file: str) -> dict[str, float]:
    """The ordinary pieces of a sentencepiece model with their scores: higher ones merge first."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    return {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}


class PrefixCounts:
    """Token counts of prefixes, for a vocabulary that puts a space before each text and falls back to bytes."""

    def __init__(self, pieces: dict[str, float]) -> None:
        self.pieces = pieces
        self.endings = {piece[i:]: False for piece in pieces for i in range(len(piece))} | dict.fromkeys(pieces, True)
        self.merges = _Remembered(self._merges)
        self.fitting = _Remembered(self._fit)
        self.words: dict[str, Sequence[int]] = {}
        self.n_chars = 0
        self.text, self.upto, self.last = "", [0], [""]

    def _merges(self, piece: str) -> list[tuple[float, str, str]]:
        """How a piece comes about from its characters: each merge's score, then the first and last part."""
        parts, steps = list(piece), []
        while len(parts) > 1:
            score, at = max((self.pieces.get(a + b, -inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if score == -inf:
                break
            parts[-at:2 - at] = [parts[-at] + parts[1 - at]]
            steps.append((score, parts[0], parts[-1]))
        return steps

    def _fit(self, pair: tuple[str, str]) -> bool:
        """Whether merging two tokens' joint text leaves the border between them."""
        before, token = pair
        left, right = self.merges[before], self.merges[token]
        if len(token) > 1 and (not right or right[-1][1] != token):
            return False
        last, first, i, j = before[-1], token[0], 0, 0
        while True:
            across = self.pieces.get(last + first, -inf)
            next_left = left[i][0] if i < len(left) else -inf
            next_right = right[j][0] if j < len(right) else -inf
            # Of equal scores the leftmost pair merges first.
            if across > next_left and across >= next_right:
                return False
            if next_left == next_right == -inf:
                return True
            if next_left >= next_right:
                last, i = left[i][2], i + 1
            else:
                first, j = right[j][1], j + 1

    def counts(self, text: str) -> list[int]:
        """The token count of each prefix of ``text``, the empty one included, valid until the next call.

        Spaces are given as in the pieces.  Prefixes shared with the text before are not worked out again.
        """
        shared = 0
        for mine, theirs in zip(text, self.text):
            if mine != theirs:
                break
            shared += 1
        self.text, counts, last = text, self.upto, self.last
        del counts[shared + 1:], last[shared + 1:]
        endings, fitting = self.endings, self.fitting
        for end in range(shared + 1, len(text) + 1):
            start = end - 1
            token = text[start:end]
            whole = endings.get(token)
            # Only one piece fits; longer ones are tried while some piece ends like this.
            while whole is not None and not (whole and (not start or fitting[last[start], token])):
                start -= 1
                token = text[start:end]
                whole = endings.get(token) if start >= 0 else None
            if whole is None:
                # A character the vocabulary lacks becomes its bytes and merges with nothing.
                start, token = end - 1, text[end - 1]
                counts.append(counts[start] + len(token.encode("utf-8", "surrogatepass")))
            else:
                counts.append(counts[start] + 1)
            last.append(token)
        return counts

    @staticmethod
    def _units(text: str) -> list[str]:
        """The parts of a text that no piece joins: each space begins one, further spaces belong to it."""
        return re.findall(f"{SPACE}+[^{SPACE}]*", SPACE + text.replace(" ", SPACE)) if text else []

    def _words(self, text: str) -> list[str]:
        """The same parts, without their space where every part has just one."""
        if not text or "  " in text or SPACE in text or text[0] == " ":
            return self._units(text)
        # A line break is in no piece, and what follows it has no space before it.
        return text.replace("\n", " \n").split(" ")

    def _remember(self, word: str) -> Sequence[int]:
        """The token count at each prefix of a part of a text, its space included."""
        counts = self.counts(word if word[:1] in (SPACE, "\n") else SPACE + word)
        self.n_chars += len(counts)
        try:
            self.words[word] = bytes(counts)
        except ValueError:
            self.words[word] = array("I", counts)
        return self.words[word]

    def totals(self, texts: list[str]) -> list[int]:
        """The token count of each text; new words are taken in order, so that neighbours share prefixes."""
        if len(self.words) > WORDS_REMEMBERED or self.n_chars > CHARS_REMEMBERED:
            self.words.clear()
            self.n_chars = 0
        words = [self._words(text) for text in texts]
        for word in sorted(word for word in set().union(*words) if word not in self.words):
            self._remember(word)
        return [sum(map(itemgetter(-1), map(self.words.__getitem__, one))) for one in words]

    def within(self, text: str, limit: int) -> int:
        """The length of the longest prefix of ``text`` that has at most ``limit`` tokens."""
        done = n_chars = 0
        for word in self._words(text):
            inside = self.words.get(word) or self._remember(word)
            if done + inside[-1] > limit:
                n_chars += max(i for i, n in enumerate(inside) if done + n <= limit)
                break
            done, n_chars = done + inside[-1], n_chars + len(inside) - 1
        return max(0, n_chars - 1)


class _Remembered(dict):
    """Results by argument; forgets all when full, so that memory stays bounded."""

    def __init__(self, function) -> None:
        self.function = function

    def __missing__(self, key):
        if len(self) >= WORDS_REMEMBERED:
            self.clear()
        value = self[key] = self.function(key)
        return value


def count_tokens(docs: DataFrame, model_file: str, limit: int) -> DataFrame:
    """The number of tokens of each text, without tokens for its beginning or end.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read.  ``model_file`` is a
    sentencepiece model of merged pieces that changes no characters and encodes unknown ones
    as bytes; only the driver reads it.  Null and empty texts have no tokens.
    Returns ``doc_id, n_bytes, n_tokens, over_limit, chars_within_limit``; the last is the length
    of the longest prefix with at most ``limit`` tokens.
    """
    pieces = docs.sparkSession.sparkContext.broadcast(read_pieces(model_file))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PrefixCounts(pieces.value)
        for batch in batches:
            texts = batch.column(1).fill_null("")
            totals, fitting = [], []
            for first, last in blocks_of(text_buffers(texts)[0], TEXT_BYTES):
                block = texts[first:last].to_pylist()
                counts = counter.totals(block)
                totals += counts
                fitting += [len(text) if n <= limit else counter.within(text, limit) for text, n in zip(block, counts)]
            n_tokens = pa.array(totals, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pc.binary_length(texts).cast(pa.int64()), n_tokens, pc.greater(n_tokens, limit), pa.array(fitting, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens", "over_limit", "chars_within_limit"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        read, "doc_id long, n_bytes long, n_tokens long, over_limit boolean, chars_within_limit long")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of ``documents`` for the 32k word-piece vocabulary in ``TOKENIZER_DIR``, against a limit of 4,096."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, root, "documents"), model_file, 4096)
