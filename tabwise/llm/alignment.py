"""How the tokens of two tokenizers correspond.

No token of either tokenizer goes on past a space that follows another
character, so both begin a token there whatever stands around it. These places
anchor the alignment: they cut a text into windows, most of them words. Few
windows make up most of a corpus, so each is encoded and aligned once and
remembered. How many documents hold each pair of linked ids is counted over the
corpus.
"""

from __future__ import annotations

import base64
import gc
import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwise.llm.common import share_file, written
from tabwise.sources.tables import read_table

#: How the byte-level vocabulary cuts a text before merging.
PIECE = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Where windows begin: at a space after anything but white space. A last space alone stays
#: with the word before it, as the sentence-piece model puts no space before an empty text.
ANCHOR = re.compile(r" (?<=\S )(?=.)", re.DOTALL)

#: Windows that a process remembers from one batch of texts to the next, and texts in a batch.
REMEMBERED, ROWS_AT_ONCE = 100_000, 100

#: Pairs of ids whose counts are sent to all executors, at some 60 bytes each; more are joined by a shuffle.
PAIRS_TO_SEND = 3_000_000

LINKS = "array<struct<a: int, b: int, times: int>>"


class Tokens:
    """What is known of each token of a vocabulary: its bytes, their number, its id as text."""

    def __init__(self, bytes_of: list[bytes], last_sign: str):
        self.bytes_of = bytes_of
        self.sizes = np.array([len(t) for t in bytes_of])
        # By whether the token is the last of its side of a group.
        self.written = np.array([[f"{i}{sign}" for i in range(len(bytes_of))] for sign in (",", last_sign)], object)


class Window(NamedTuple):
    """The numbers of tokens and groups of a window, its groups, and its links as 64-bit codes."""

    n_a: int
    n_b: int
    n_groups: int
    groups: str
    links: bytes


#: A window that a tokenizer does not give back exactly.
LOST = Window(0, 0, 0, "", b"")


def aligned(windows: list[tuple[list[int], list[int]]], a_tokens: Tokens, b_tokens: Tokens) -> list[Window]:
    """Aligns many windows, each a pair of id lists that cover the same bytes.

    A group ends where a token of both ends; groups are written
    ``a1,a2|b1;a3|b2,b3``. A link is a pair of tokens that share a byte. The
    windows are laid end to end, so that one search serves them all.
    """
    a, b = (np.array([*chain.from_iterable(side)], np.int32) for side in zip(*windows))
    a_ends, b_ends = np.cumsum(a_tokens.sizes[a]), np.cumsum(b_tokens.sizes[b])
    until = np.searchsorted(b_ends, a_ends)  # the token of b that covers each last byte
    since = np.searchsorted(b_ends, a_ends - a_tokens.sizes[a], "right")
    a_last = b_ends[until] == a_ends
    b_last = np.zeros(len(b), bool)
    b_last[until[a_last]] = True
    a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
    order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
    texts = np.concatenate([a_tokens.written[a_last.astype(int), a], b_tokens.written[b_last.astype(int), b]])[order].tolist()
    partners = until - since + 1
    starts = np.cumsum(partners) - partners
    partner = np.arange(partners.sum()) - np.repeat(starts - since, partners)
    codes = (np.repeat(a.astype(np.int64), partners) << 32 | b[partner]).tobytes()
    a_cuts, b_cuts = (np.cumsum([0, *map(len, side)]) for side in zip(*windows))
    text_cuts = (a_cuts + b_cuts).tolist()
    link_cuts = (np.append(starts, len(partner))[a_cuts] * 8).tolist()
    group_counts = np.diff(np.append(a_group, a_last.sum())[a_cuts]).tolist()
    return [Window(len(x), len(y), n, "".join(texts[i:j])[:-1], codes[k:m])
            for (x, y), i, j, n, k, m in zip(windows, text_cuts, text_cuts[1:], group_counts, link_cuts, link_cuts[1:])]


class Alignment(NamedTuple):
    """How the tokens of one text correspond: numbers, groups, distinct links as 64-bit codes and how often each occurs."""

    n_a: int
    n_b: int
    n_groups: int
    n_links: int
    groups: str
    links: np.ndarray
    times: np.ndarray


class Aligner:
    """Encodes and aligns texts in one process."""

    def __init__(self, ranks_path: str, pieces_path: str):
        with open(ranks_path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.a = tiktoken.Encoding("bytes", pat_str=PIECE, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        self.a_tokens = Tokens(sorted(ranks, key=ranks.__getitem__), "|")
        self.b_tokens = Tokens([self._piece_bytes(i) for i in range(self.b.vocab_size())], ";")
        # A model with pieces of several words may encode a word differently beside others.
        self.anchored = not any(re.search("[^▁]▁", self.b.id_to_piece(i)) for i in range(self.b.vocab_size()))
        self.known: dict[str, Window] = {}

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def _cut(self, text: str) -> list[str]:
        """The windows of a text, each without the space before it."""
        return [] if not text else ANCHOR.split(text) if self.anchored else [text]

    def _learn(self, new: list[str]) -> None:
        """Encodes and aligns windows, and remembers them. The byte-level tokenizer gives back any text."""
        self.known.update(dict.fromkeys(new, LOST))
        bytes_of, exact = self.b_tokens.bytes_of.__getitem__, {}
        for window, b in zip(new, self.b.encode(new, num_threads=1)):
            whole = " " + window
            if b"".join(map(bytes_of, b)) == whole.encode():
                exact[window] = self.a.encode_ordinary(whole), b
        if exact:
            self.known.update(zip(exact, aligned([*exact.values()], self.a_tokens, self.b_tokens)))

    def align(self, texts: list[str]) -> list[Alignment]:
        """How the tokens of each text correspond. New windows of all texts are aligned together.

        The search for unused cycles is off meanwhile: the many tuples made here
        have none, and looking through them takes a third of the time.
        """
        searching = gc.isenabled()
        gc.disable()
        try:
            return self._align(texts)
        finally:
            if searching:
                gc.enable()

    def _align(self, texts: list[str]) -> list[Alignment]:
        cut = [self._cut(t) for t in texts]
        needed = set().union(*cut)
        if len(self.known) > REMEMBERED:  # frequent windows are mostly among those needed now
            self.known = {window: self.known[window] for window in needed & self.known.keys()}
        self._learn(list(needed.difference(self.known)))
        found = []
        for windows in cut:
            parts = [*zip(*map(self.known.__getitem__, windows))]
            n_a, n_b, n_groups, groups, links = parts if parts and all(parts[0]) else [()] * 5
            codes = np.frombuffer(b"".join(links), np.int64)
            found.append(Alignment(sum(n_a), sum(n_b), sum(n_groups), len(codes), ";".join(groups), *np.unique(codes, return_counts=True)))
        return found


@cache
def _aligner(ranks: str, pieces: str) -> Aligner:
    return Aligner(SparkFiles.get(ranks), SparkFiles.get(pieces))


def alignments(rows: DataFrame, ranks_path: str, pieces_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``rows``: how the tokens of its text correspond.

    ``ranks_path`` is the rank file of a byte-level vocabulary, ``pieces_path``
    a sentence-piece model, both on the driver. A space is put in front of the
    text for both. Returns the identifier, ``n_a`` and ``n_b`` (tokens),
    ``n_groups``, ``n_links``, ``groups`` (see ``aligned``) and ``links``, the
    distinct pairs of linked ids with their ``times``. A text that is NULL,
    empty or not given back exactly by either tokenizer has no tokens. Other
    columns are ignored; an empty table gives an empty result.
    """
    spark, names = rows.sparkSession, []
    for path, kind in ((ranks_path, "ranks"), (pieces_path, "pieces")):
        with open(path, "rb") as f:
            names.append(share_file(spark, f.read(), kind))
    asked = rows.select(F.col(id_col), F.coalesce(text_col, F.lit("")).alias("_text"))
    ids = asked.schema[0]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*names)
        for batch in batches:
            for i in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(i, ROWS_AT_ONCE)
                *numbers, groups, codes, times = zip(*aligner.align(part.column(1).to_pylist()))
                codes, ends = np.concatenate(codes), np.cumsum([0, *map(len, codes)])
                pairs = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (codes >> 32, codes & 0xFFFFFFFF, np.concatenate(times))],
                                                   ["a", "b", "times"])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *[pa.array(n, pa.int64()) for n in numbers], pa.array(groups, pa.string()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)],
                    [id_col, "n_a", "n_b", "n_groups", "n_links", "groups", "links"])

    return asked.mapInArrow(align, f"`{ids.name}` {ids.dataType.simpleString()}, n_a long, n_b long, n_groups long, "
                                   f"n_links long, groups string, links {LINKS}")


def pair_counts(found: DataFrame) -> DataFrame:
    """For each pair of ids in ``links``, how many rows hold it (``rows``) and whether no other partner of ``a`` has more (``best``)."""
    pairs = found.select(F.inline("links")).groupBy("a", "b").agg(F.count("*").alias("rows"))
    most = pairs.groupBy("a").agg(F.max("rows").alias("most"))  # at most one row per id of the vocabulary
    return pairs.join(most, "a").select("a", "b", "rows", (F.col("rows") == F.col("most")).alias("best"))


def with_support(found: DataFrame) -> DataFrame:
    """``found`` with how well the corpus supports each row's links, in place of ``links``.

    Adds ``n_best``, the links whose pair is in as many rows as any of its
    first id, and ``count_sum``, the rows that hold each link's pair, summed.
    """
    placed = written(found.withColumn("_at", F.monotonically_increasing_id()), "alignment")
    counts = written(pair_counts(placed), "alignment_pairs")
    if counts.count() <= PAIRS_TO_SEND:
        counts = F.broadcast(counts)
    support = (placed.select("_at", F.inline("links")).join(counts, ["a", "b"]).groupBy("_at")
                     .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                          F.sum(F.col("times") * F.col("rows")).alias("count_sum")))
    return (placed.drop("links").join(support, "_at", "left").drop("_at")
                  .fillna(0, ["n_best", "count_sum"]))


def document_alignments(spark: SparkSession, table_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two installed tokenizers correspond in all ``documents``, with a digest of the groups."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    found = alignments(read_table(spark, table_dir, "documents"), os.path.join(folder, "byte_bpe_50k.tiktoken"),
                       os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return with_support(found.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
