"""The probability of a text over all ways to cut it into subwords.

A text is a sequence of words and an end. Each word, with a space in front, may
be cut into the pieces of an existing subword vocabulary in many ways, or be
taken whole if the training texts have it; its probability is the sum over all
ways, found by one pass over the word with logarithms. The vocabulary's scores
give the order of its pieces; their probabilities are fitted to the different
training words from there. A whole word counts as often as it was seen less
DISCOUNT, and what that leaves over is for words in pieces.
"""

from __future__ import annotations

import math
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwise.llm.common import ascii_lower, written
from tabwise.llm.lexicon import Lexicon, compiled
from tabwise.llm.tokens import least_count
from tabwise.sources.tables import read_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"

#: Words of at most so many bytes are summed side by side. Longer ones are taken
#: one by one, their pieces looked up for STRETCH bytes at once.
SHORT, STRETCH = 48, 50_000

#: Rounds of fitting, and what each piece counts on top of what is seen.
ROUNDS, EXTRA = 3, 0.05

DISCOUNT = 0.75

#: Words whose scores all executors get at once; rarer ones are joined.
COMMON_WORDS = 200_000


class Pieces:
    """A subword vocabulary with a probability for each piece."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        order: dict[bytes, float] = {}
        for i in range(model.get_piece_size()):
            if model.is_byte(i):
                order.setdefault(bytes([int(model.id_to_piece(i)[3:5], 16)]), len(order) + 1)
            elif not model.is_control(i) and not model.is_unknown(i):
                order[model.id_to_piece(i).replace("▁", " ").encode()] = 1 - model.get_score(i)
        self.size = len(order)
        self.automaton = compiled({piece: [] for piece in order})
        weights = np.array([1 / order[piece] for piece in sorted(order)])
        self.logs = np.log(weights / weights.sum())

    def fit(self, seen: np.ndarray) -> None:
        """Takes over how often each piece was seen."""
        self.logs = np.log((seen + EXTRA) / (seen.sum() + EXTRA * self.size))


def _add(sums: array, sources: np.ndarray, targets: np.ndarray, logs: np.ndarray) -> None:
    """Adds to each target's sum its source's times the piece between them, one after the other; all are logarithms."""
    for source, target, log in zip(sources.tolist(), targets.tolist(), logs.tolist()):
        less, more = sums[source] + log, sums[target]
        if less > more:
            less, more = more, less
        if less > -math.inf:
            more += math.log1p(math.exp(less - more))
        sums[target] = more


class Lattice:
    """Sums over all cuts of many words at the same time."""

    def __init__(self, automaton: bytes, logs: np.ndarray):
        self.lexicon, self.logs = Lexicon(automaton), logs

    def _short(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The short words' bytes in rows of like length, with lengths and the words' numbers."""
        short = sorted((len(w) + 1, n) for n, w in enumerate(words) if len(w) < SHORT)
        for begin in range(0, len(short), 5000):
            part = short[begin:begin + 5000]
            width = part[-1][0]
            text = np.array([b" " + words[n] for _, n in part], f"S{width}")
            sizes, owners = np.array(part).T
            yield text.view(np.uint8).reshape(-1, width), sizes, owners

    def _pieces(self, text: np.ndarray, first: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pieces of a long word that begin in the STRETCH bytes from ``first`` on, in order: begins, ends and numbers."""
        at = np.arange(first, min(first + STRETCH, len(text)))
        state, number, end = np.full(len(at), self.lexicon.root), np.zeros(len(at), np.int64), at
        found = [(at[:0], at[:0], number[:0])]
        while len(at):
            known, state, skipped = self.lexicon.moved(state, text[end])
            at, state, number, end = at[known], state[known], number[known] + skipped[known], end[known] + 1
            ends = self.lexicon.ends[state] == 1
            found.append((at[ends], end[ends], number[ends]))
            more = end < len(text)
            at, state, number, end = at[more], state[more], number[more], end[more]
        begins, ends, numbers = map(np.concatenate, zip(*found))
        order = np.argsort(begins, kind="stable")
        return begins[order], ends[order], numbers[order]

    def _before(self, text: np.ndarray) -> np.ndarray:
        """For each place in a long word, the logarithm of the sum over all cuts of what is before it."""
        sums = array("d", [0.0]) + array("d", [-np.inf]) * len(text)
        for first in range(0, len(text), STRETCH):
            begins, ends, numbers = self._pieces(text, first)
            _add(sums, begins, ends, self.logs[numbers])
        return np.array(sums)

    def _steps(self, text: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """All pieces in all rows, by where they begin and end: the rows that have one, and which."""
        for begin in range(text.shape[1]):
            rows = np.flatnonzero(sizes > begin)
            state, number = np.full(len(rows), self.lexicon.root), np.zeros(len(rows), np.int64)
            for end in range(begin, text.shape[1]):
                known, state, skipped = self.lexicon.moved(state, text[rows, end])
                known &= sizes[rows] > end
                rows, state, number = rows[known], state[known], number[known] + skipped[known]
                if not len(rows):
                    break
                ends = self.lexicon.ends[state] == 1
                if ends.any():
                    yield begin, end + 1, rows[ends], number[ends]

    def logarithms(self, words: list[bytes]) -> np.ndarray:
        """The natural logarithm of each word's probability."""
        found = np.zeros(len(words))
        for n, word in enumerate(words):
            if len(word) >= SHORT:
                found[n] = self._before(np.frombuffer(b" " + word, np.uint8))[-1]
        for text, sizes, owners in self._short(words):
            sums = np.full((len(text), text.shape[1] + 1), -np.inf)
            sums[:, 0] = 0
            for begin, end, rows, pieces in self._steps(text, sizes):
                sums[rows, end] = np.logaddexp(sums[rows, end], sums[rows, begin] + self.logs[pieces])
            found[owners] = sums[np.arange(len(text)), sizes]
        return found

    def seen(self, words: list[bytes]) -> np.ndarray:
        """How often each piece is expected in the words, over all their cuts."""
        found = np.zeros(len(self.logs))
        for word in words:
            if len(word) >= SHORT:
                text = np.frombuffer(b" " + word, np.uint8)
                before, after = self._before(text), array("d", [-np.inf]) * len(text) + array("d", [0.0])
                for first in reversed(range(0, len(text), STRETCH)):
                    begins, ends, numbers = self._pieces(text, first)
                    _add(after, ends[::-1], begins[::-1], self.logs[numbers][::-1])
                    found += np.bincount(numbers, np.exp(before[begins] + self.logs[numbers] + np.frombuffer(after)[ends] - before[-1]), len(found))
        for text, sizes, _ in self._short(words):
            steps, each = list(self._steps(text, sizes)), np.arange(len(text))
            before = np.full((len(text), text.shape[1] + 1), -np.inf)
            after = before.copy()
            before[:, 0] = after[each, sizes] = 0
            for begin, end, rows, pieces in steps:
                before[rows, end] = np.logaddexp(before[rows, end], before[rows, begin] + self.logs[pieces])
            whole = before[each, sizes]
            for begin, end, rows, pieces in reversed(steps):
                rest = self.logs[pieces] + after[rows, end]
                after[rows, begin] = np.logaddexp(after[rows, begin], rest)
                found += np.bincount(pieces, np.exp(before[rows, begin] + rest - whole[rows]), len(found))
        return found


def fitted(words: DataFrame, path: str) -> Pieces:
    """Piece probabilities that suit the different ``words``."""
    pieces = Pieces(path)
    context = words.sparkSession.sparkContext
    automaton = context.broadcast(pieces.automaton)
    for _ in range(ROUNDS):
        logs = context.broadcast(pieces.logs)

        def expected(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            lattice, total = Lattice(automaton.value, logs.value), 0
            for batch in batches:
                total = total + lattice.seen([w.encode() for w in batch["word"]])
            if np.ndim(total):
                used = np.flatnonzero(total)
                yield pd.DataFrame({"piece": used, "n": total[used]})

        sums = (words.select("word").mapInPandas(expected, "piece long, n double")
                     .groupBy("piece").agg(F.sum("n").alias("n")).toPandas())
        pieces.fit(np.bincount(sums["piece"].astype(int), sums["n"].astype(float), pieces.size))
    return pieces


def score_texts(rows: DataFrame, training: str, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``rows`` with the logarithms (base 10) of its probability.

    ``training`` is an SQL condition for the rows to learn from; the vocabulary is
    a SentencePiece file at ``path``. A-Z count as small letters. Returns the
    identifier, ``n_tokens`` (words and the end), ``n_known`` (those that the
    training rows have), ``train_tokens``, ``base_score`` (by how often each word
    was seen) and ``score``. NULL and empty texts are an end alone. Repeated rows
    each get their row; without training rows the vocabulary's order decides.
    """
    text = F.coalesce(text_col, F.lit(""))
    docs = rows.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"),
                       F.coalesce(F.expr(training), F.lit(True)).alias("learn"),
                       F.split(text, WHITE_SPACE).alias("words"))
    # Words are counted and looked up as they are written; only the different forms are put in small letters.
    tokens = docs.select("id", "a", "b", "learn", F.explode("words").alias("form")).where("form != ''")
    forms = written(tokens.groupBy("form").agg(F.count("*").alias("n"), F.count_if("learn").alias("known"))
                          .withColumn("word", ascii_lower(F.col("form"))), "lm_forms")
    counts = written(forms.groupBy("word").agg(F.sum("known").alias("known")), "lm_words")
    texts = docs.where("learn").count()
    seen, kinds = counts.agg(F.coalesce(F.sum("known"), F.lit(0)), F.count_if(F.col("known") > 0)).first()
    total = seen + texts
    rest = total + 0.5 * (kinds + (texts > 0) + 1)

    # A word or end in pieces: what the discounts leave over, and one token more.
    pieces = fitted(counts.where("known > 0"), path)
    spelled = (DISCOUNT * (kinds + (texts > 0)) + 1) / (total + 1)
    end = max(texts - DISCOUNT, 0) / (total + 1) + spelled / (kinds + 2)
    spelled *= (kinds + 1) / (kinds + 2)
    context = rows.sparkSession.sparkContext
    automaton, logs = context.broadcast(pieces.automaton), context.broadcast(pieces.logs)

    @F.pandas_udf("double")
    def logarithm(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lattice = Lattice(automaton.value, logs.value)
        for words in batches:
            yield pd.Series(lattice.logarithms([w.encode() for w in words]) / np.log(10))

    whole = (F.col("known") - DISCOUNT) / (total + 1)
    in_pieces = F.col("score") + float(np.log10(spelled))
    scores = counts.withColumn("score", logarithm("word")).select(
        "word", (F.col("known") > 0).cast("int").alias("known"), F.log10((F.col("known") + 0.5) / rest).alias("base"),
        F.when(F.col("known") > 0, F.log10(whole + F.pow(F.lit(10.0), in_pieces))).otherwise(in_pieces).alias("score"))
    scored = written(forms.select("form", "n", "word").join(scores, "word").drop("word"), "lm_scores")
    common = F.col("n") >= least_count(scored, "n", COMMON_WORDS)
    head, tail = scored.where(common).drop("n"), scored.where(~common).drop("n")
    sums = [F.sum(c).alias(c) for c in ("ends", "n_tokens", "n_known", "base", "score")]
    key, values = ["id", "a", "b"], [F.lit(0).alias("ends"), F.lit(1).alias("n_tokens"), F.col("known").alias("n_known"), "base", "score"]
    ends = docs.select(*key, F.lit(1).alias("ends"), F.lit(1).alias("n_tokens"), F.lit(int(texts > 0)).alias("n_known"),
                       F.lit(float(np.log10((texts + 0.5) / rest))).alias("base"), F.lit(float(np.log10(end))).alias("score"))
    often = tokens.join(F.broadcast(head), "form").select(*key, *values)
    seldom = tokens.join(F.broadcast(head.select("form")), "form", "left_anti").join(tail, "form").select(*key, *values)
    # Repeated rows share a key: their sums are divided among them again.
    return (ends.unionAll(often).unionAll(seldom).groupBy(*key).agg(*sums)
                .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("ends").cast("int"))))
                .select(F.col("id").alias(id_col), *[(F.col(c) / F.col("ends")).cast("long").alias(c) for c in ("n_tokens", "n_known")],
                        F.lit(total).cast("long").alias("train_tokens"), (F.col("base") / F.col("ends")).alias("base_score"),
                        (F.col("score") / F.col("ends")).alias("score")))


def document_probabilities(spark: SparkSession, table_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The probability of all ``documents``, learned from four fifths of them."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    held_out = "crc32(cast(doc_id as string)) % 5 = 1"
    found = score_texts(read_table(spark, table_dir, "documents"), f"not ({held_out})", path)
    return found.select("doc_id", F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"), "n_tokens", "n_known",
                        "train_tokens", "base_score", "score")
