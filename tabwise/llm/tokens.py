"""Byte-level BPE encoding and decoding with an existing vocabulary.

The frequent words of the corpus are encoded once and compiled into a lexicon
that every executor maps into memory (see ``lexicon``). Words that it lacks are
merged by the vocabulary's rules, so the ids are always those of the
vocabulary's own tokenizer.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwise.llm.common import share_file, written
from tabwise.llm.lexicon import Lexicon, compiled
from tabwise.sources.tables import read_table

#: The parts of a text that are merged on their own: English contractions,
#: letters, digits, other signs, white space.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: A place where one piece always ends: white space after something else.
CUT = regex.compile(r"\S(?=\s)")

#: Characters of a text taken at once, and words that a process remembers.
CHARS_AT_ONCE, REMEMBERED = 100_000, 100_000

#: Bytes of a piece that is merged side by side with others.
SHORT = 32

#: Texts handed back at once; Spark sends more, but their results needn't be held together.
ROWS_AT_ONCE = 200

#: Words in the lexicon, each with and without a space in front.
FREQUENT_WORDS = 60_000


def vocabulary_path(folder: str | None = None) -> str:
    """The 50k byte-level vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Vocabulary:
    """Ids and merge rules of a tokenizer file for byte-level BPE."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        model, added = file["model"], file["added_tokens"]
        kinds = {file["pre_tokenizer"]["type"], file["decoder"]["type"]}
        if model["type"] != "BPE" or kinds != {"ByteLevel"} or file["normalizer"] or file["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        if any(a["lstrip"] or a["rstrip"] or a["single_word"] for a in added):
            raise ValueError(f"{path} has added tokens that take in their surroundings")
        # The file writes each byte as one visible character: itself if it is
        # visible in Latin-1, else the next one from U+0100 on.
        visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [b for b in range(256) if b not in set(visible)]
        byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
        vocab = model["vocab"]
        self.added = {a["content"]: a["id"] for a in added}
        bytes_of = {i: bytes(byte_of[c] for c in t) for t, i in vocab.items()} | {i: t.encode() for t, i in self.added.items()}
        self.bytes_of = [bytes_of.get(i, b"") for i in range(max(bytes_of) + 1)]
        self._byte_ids = np.array([vocab[c] for _, c in sorted((b, c) for c, b in byte_of.items())])
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)}
        # The same as arrays: pairs in sorted order with a rank each, and what each rank gives.
        self._pairs = np.array([a << 32 | b for a, b in self.merges], np.int64)
        self._ranks = np.argsort(self._pairs)
        self._pairs = self._pairs[self._ranks]
        self._results = np.array([new for _, new in self.merges.values()], np.int64)
        self.special = regex.compile("|".join(map(regex.escape, sorted(self.added, key=len, reverse=True)))) if added else None

    def merged(self, words: list[bytes]) -> list[bytes]:
        """The ids of each piece: the pair with the best rank is merged first, the leftmost of equals."""
        short = [w for w in words if len(w) <= SHORT]
        found = iter(self._merged_together(short) if short else ())
        return [next(found) if len(w) <= SHORT else self._merged_by_queue(w) for w in words]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of ids, or the number of ranks if they don't merge; -1 is no id."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self._pairs, pair), len(self._pairs) - 1)
        return np.where(self._pairs[at] == pair, self._ranks[at], len(self._pairs))

    def _merged_together(self, words: list[bytes]) -> list[bytes]:
        """One row of ids per word; each round makes one merge in every row that still has one."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        width = int(sizes.max())
        text = np.array(words, f"S{width}").view(np.uint8).reshape(-1, width)
        ids = np.full((len(words), width + 1), -1)
        ids[:, :-1] = np.where(np.arange(width) < sizes[:, None], self._byte_ids[text], -1)
        done, open_rows, ranks = ids.copy(), np.arange(len(words)), self._rank(ids[:, :-1], ids[:, 1:])
        while True:
            at = ranks.argmin(1)
            best = ranks[np.arange(len(at)), at]
            merges = best < len(self._pairs)
            done[open_rows[~merges]] = ids[~merges]
            if not merges.any():
                break
            open_rows, ids, ranks, at, best = (x[merges] for x in (open_rows, ids, ranks, at, best))
            row = np.arange(len(at))
            ids[row, at] = self._results[best]
            after = np.arange(width) + (np.arange(width) > at[:, None])  # all but the merged pair's second id
            ids[:, :-1] = np.take_along_axis(ids, after, 1)
            ranks[:, :-1] = np.take_along_axis(ranks, after[:, :-1], 1)
            ids[:, -1] = -1
            ranks[row, at] = self._rank(ids[row, at], ids[row, at + 1])
            row, at = row[at > 0], at[at > 0]
            ranks[row, at - 1] = self._rank(ids[row, at - 1], ids[row, at])
        return [r[:n].tobytes() for r, n in zip(done.astype(np.int32), (done >= 0).sum(1).tolist())]

    def _merged_by_queue(self, word: bytes) -> bytes:
        """The ids of one piece, in a time that hardly grows faster than a very long piece."""
        ids: list[int | None] = self._byte_ids[np.frombuffer(word, np.uint8)].tolist()
        after, prior = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        queue = [(*self.merges[p], i, p) for i, p in enumerate(zip(ids, ids[1:])) if p in self.merges]
        heapq.heapify(queue)
        while queue:
            _, new, i, pair = heapq.heappop(queue)
            j = after[i]
            if j >= len(ids) or (ids[i], ids[j]) != pair:
                continue  # one of the two has been merged since
            ids[i], ids[j], after[i] = new, None, after[j]
            if after[i] < len(ids):
                prior[after[i]] = i
            for a, b in ((prior[i], i), (i, after[i])):
                if a >= 0 and b < len(ids) and (ids[a], ids[b]) in self.merges:
                    heapq.heappush(queue, (*self.merges[ids[a], ids[b]], a, (ids[a], ids[b])))
        return np.array([i for i in ids if i is not None], np.int32).tobytes()


class Encoder:
    """Encodes texts in one process; ids are kept as bytes of 32-bit integers."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon):
        self.vocabulary, self.lexicon = vocabulary, lexicon
        # An added token stands under its id, so that no piece is taken for it.
        self.added = {i: np.int32(i).tobytes() for i in vocabulary.added.values()}
        self.known = dict(self.added)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text. New pieces of many texts are looked up and merged together."""
        found: list[list[bytes]] = [[] for _ in texts]
        waiting, size = [], 0
        for ids, text in zip(found, texts):
            for pieces, chars in self._stretches(text):
                waiting.append((ids, pieces))
                size += chars
                if size >= CHARS_AT_ONCE:
                    self._settle(waiting)
                    waiting, size = [], 0
        self._settle(waiting)
        return [b"".join(ids) for ids in found]

    def _stretches(self, text: str) -> Iterator[tuple[list, int]]:
        """The pieces of a text in order, some at a time, with the length of what they come from."""
        begin = 0
        for mark in self.vocabulary.special.finditer(text) if self.vocabulary.special else ():
            yield from self._plain(text[begin:mark.start()])
            yield [self.vocabulary.added[mark[0]]], len(mark[0])
            begin = mark.end()
        yield from self._plain(text[begin:])

    @staticmethod
    def _plain(text: str) -> Iterator[tuple[list, int]]:
        begin = 0
        while begin < len(text):
            cut = CUT.search(text, begin + CHARS_AT_ONCE)
            end = cut.end() if cut else len(text)
            yield PIECE.findall(text[begin:end]), end - begin
            begin = end

    def _settle(self, waiting: list[tuple[list[bytes], list]]) -> None:
        """Appends the ids of the waiting pieces to those of their texts."""
        if len(self.known) > REMEMBERED:
            self.known = dict(self.added)
        if new := list(set().union(*[pieces for _, pieces in waiting]).difference(self.known)):
            words = [p.encode() for p in new]
            numbers = self.lexicon.numbers(words).tolist()
            merged = iter(self.vocabulary.merged([w for w, number in zip(words, numbers) if number < 0]))
            self.known.update((p, next(merged) if number < 0 else self.lexicon.outputs(number).tobytes())
                              for p, number in zip(new, numbers))
        for ids, pieces in waiting:
            ids.append(b"".join(map(self.known.__getitem__, pieces)))


@cache
def _vocabulary(name: str) -> Vocabulary:
    return Vocabulary(SparkFiles.get(name))


@cache
def _encoder(vocabulary: str, lexicon: str) -> Encoder:
    return Encoder(_vocabulary(vocabulary), Lexicon(SparkFiles.get(lexicon)))


def _slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        for i in range(0, len(batch), ROWS_AT_ONCE):
            yield batch.slice(i, ROWS_AT_ONCE)


def frequent_words(corpus: DataFrame, text_col: str, most: int) -> list[str]:
    """The most frequent runs of letters, ``most`` at most and in no order.

    All words that occur as often as each other are in or out together, so the
    least count that fits is found first and only the words above it leave the
    executors.
    """
    counts = written(corpus.select(F.explode(F.split(text_col, r"[^\p{L}]+")).alias("word")).where("word != ''")
                           .groupBy("word").count(), "word_counts")
    return [r["word"] for r in counts.where(F.col("count") >= least_count(counts, "count", most)).select("word").collect()]


def least_count(counts: DataFrame, count_col: str, most: int) -> int:
    """The least count that no more than ``most`` rows of ``counts`` reach."""
    total = 0
    for often, rows in counts.groupBy(count_col).agg(F.count("*")).orderBy(F.desc(count_col)).toLocalIterator():
        total += rows
        if total > most:
            return often + 1
    return 1


class Tokenizer:
    """A vocabulary and a lexicon on all executors.

    ``path`` is the tokenizer's JSON file on the driver. The lexicon holds the
    ``frequent`` most frequent words of ``corpus``.
    """

    def __init__(self, path: str, corpus: DataFrame, text_col: str = "text", frequent: int = FREQUENT_WORDS):
        vocabulary = Vocabulary(path)
        pieces = [p.encode() for w in frequent_words(corpus, text_col, frequent) for p in (w, " " + w) if len(p) <= 40]
        spark = corpus.sparkSession
        with open(path, "rb") as f:
            self._vocabulary = share_file(spark, f.read(), "vocabulary")
        ids = [np.frombuffer(i, np.int32).tolist() for i in vocabulary.merged(pieces)]
        self._lexicon = share_file(spark, compiled(dict(zip(pieces, ids))), "lexicon")

    def encode(self, text: Column) -> Column:
        """The token ids of a text column as an array; empty for NULL."""
        vocabulary, lexicon = self._vocabulary, self._lexicon

        @F.arrow_udf("array<int>")
        def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = _encoder(vocabulary, lexicon)
            for texts in _slices(batches):
                found = encoder.encode(texts.to_pylist())
                offsets = np.cumsum([0, *map(len, found)]) // 4
                yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))

        return encoded(F.coalesce(text, F.lit("")))

    def decode(self, ids: Column) -> Column:
        """The text of an array of token ids; bytes that are no UTF-8 become U+FFFD."""
        vocabulary = self._vocabulary

        @F.arrow_udf("string")
        def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            bytes_of = _vocabulary(vocabulary).bytes_of
            for arrays in _slices(batches):
                yield pa.array([b"".join(map(bytes_of.__getitem__, a.values.to_numpy().tolist() if a.is_valid else ())).decode("utf-8", "replace")
                                for a in arrays], pa.string())

        return decoded(ids)


def round_trip(rows: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``rows``: identifier, ``token_ids`` and the ``decoded`` text.

    NULL counts as empty, which has no tokens. Repeated rows each get their row,
    other columns are ignored, and an empty table gives an empty result.
    """
    rows = rows.select(F.col(id_col), F.col(text_col).alias("_text"))
    tokenizer = Tokenizer(tokenizer_path, rows, "_text")
    return rows.select(id_col, tokenizer.encode(F.col("_text")).alias("token_ids")).withColumn(
        "decoded", tokenizer.decode(F.col("token_ids")))


def tokenized(rows: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """``rows`` with ``token_ids`` in place of the text, and ``intact``: whether decoding gives the text back.

    Columns of ``rows`` with these two names are replaced.
    """
    tokenizer = Tokenizer(tokenizer_path, rows, text_col)
    others = [c for c in rows.columns if c not in (text_col, "token_ids", "intact")]
    text = F.coalesce(F.col("_text"), F.lit(""))
    return (rows.select(*others, F.col(text_col).alias("_text")).withColumn("token_ids", tokenizer.encode(F.col("_text")))
                .select(*others, "token_ids", (tokenizer.decode(F.col("token_ids")) == text).alias("intact")))


def document_tokens(spark: SparkSession, table_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the ``documents`` are encoded, with digests of the ids and of the text decoded from them."""
    found = round_trip(read_table(spark, table_dir, "documents"), vocabulary_path(tokenizer_dir))
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return found.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
