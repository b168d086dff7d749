"""Spelling variants: words one edit apart, each led to its most frequent form.

Two words one edit apart share half of the shorter one: an edit falls into one
of its two halves and leaves the other as it is, moved by one place at most.
So each word gives its two halves as chunks, and, as the longer or equal
partner, its grams at the places where such a chunk can stand. Equal grams
bring two words together, and their edit distance is then verified.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwise.llm.common import ascii_lower, written
from tabwise.operators.ranking import global_rank


def letter_runs(text: Column) -> Column:
    """The runs of Latin letters in a text, A-Z in lower case, as an array; empty strings may stand at its ends."""
    return F.split(ascii_lower(F.coalesce(text, F.lit(""))), "[^a-zÀ-ÿ]+")


def _part(word: Column, begin: Column | int, size: Column) -> Column:
    return F.substring(word, F.lit(begin) if isinstance(begin, int) else begin, size)


def _chunks(words: DataFrame) -> DataFrame:
    """Each word's two disjoint chunks, which make up the word."""
    word, size = F.col("word"), F.length("word")
    half = F.shiftright(size, 1)
    chunks = F.array(*[F.struct(size.alias("size"), F.lit(k).alias("chunk"), gram.alias("gram"))
                       for k, gram in ((1, _part(word, 1, half)), (2, _part(word, half + 1, size - half)))])
    return words.select("rank", "word", F.inline(chunks))


def _grams(words: DataFrame) -> DataFrame:
    """Each word's grams where a partner's chunk can stand; ``size`` is the partner's length."""
    word, grams = F.col("word"), []
    for shift in (0, 1):  # a partner of the same length, and one that is a character shorter
        size = F.length("word") - shift
        half = F.shiftright(size, 1)
        grams += [F.struct(size.alias("size"), F.lit(k).alias("chunk"), gram.alias("gram"), F.lit(shift).alias("shift"))
                  for k, gram in ((1, _part(word, 1, half)), (2, _part(word, half + 1 + shift, size - half)))]
    return words.select("rank", "word", F.inline(F.array(*grams)))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (rank, word) one edit apart, each once, as the ranks ``a`` and ``b``."""
    a, b = _chunks(words).alias("a"), _grams(words).alias("b")
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("size", "chunk", "gram")]
    # Words of one length meet from both sides. A character between the two
    # chunks leaves both as they are; then the first one counts.
    half = F.shiftright(F.col("a.size"), 1)
    once = F.when(F.col("b.shift") == 0, F.col("a.rank") < F.col("b.rank")).otherwise(
        (F.col("a.chunk") == 1) | (_part(F.col("a.word"), 1, half) != _part(F.col("b.word"), 1, half)))
    return (a.join(b, [*same, once, F.levenshtein("a.word", "b.word", 1) == 1])
             .select(F.col("a.rank").alias("a"), F.col("b.rank").alias("b")))


def _roots(forms: DataFrame) -> DataFrame:
    """The last word that each of ``forms`` (rank, form_rank) leads to, as ``root_rank``; each round doubles the steps."""
    found = written(forms.select("rank", F.col("form_rank").alias("root_rank")), "spelling")
    while True:
        ahead = found.select(F.col("rank").alias("root_rank"), F.col("root_rank").alias("further"))
        found = written(found.select("rank", "root_rank").join(ahead, "root_rank", "left").select(
            "rank", F.coalesce("further", "root_rank").alias("root_rank"), F.col("further").isNotNull().alias("moved")), "spelling")
        if found.where("moved").isEmpty():
            return found.select("rank", "root_rank")


def word_forms(words: DataFrame, word_col: str = "word", least_length: int = 5, least_count: int = 3,
               ratio: float = 2.0) -> DataFrame:
    """One row per distinct word of ``words``, which has a row per occurrence.

    Returns ``word``; ``form``, the most frequent word one edit apart, of
    equals the first in code-point order, if it occurs at least ``ratio``
    times as often, else NULL; ``root``, where following the forms ends, the
    word itself if it has none; the word's count ``n``; ``n_near``, how many
    words are one edit apart; and ``form_n``. ``ratio`` must be above 1. Words
    shorter than ``least_length`` characters or rarer than ``least_count`` and
    NULLs are left out. Other columns are ignored; an empty table gives an
    empty result.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1, or forms could lead back to the word")
    counts = written(words.select(F.col(word_col).alias("word")).where(F.length("word") >= least_length)
                          .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count), "spelling")
    # Frequent words come first, so the best partner is the one of the least rank.
    ranked = global_rank(counts, [F.col("n").desc(), F.col("word")])
    both = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    near = (near_words(ranked.select("rank", "word")).select(F.inline(both)).groupBy(F.col("a").alias("rank"))
            .agg(F.count("*").alias("n_near"), F.min("b").alias("form_rank")))
    better = ranked.select(F.col("rank").alias("form_rank"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    found = written(ranked.join(near, "rank", "left").join(better, "form_rank", "left"), "spelling")
    leads = F.col("form_n") >= ratio * F.col("n")
    ends = ranked.select(F.col("rank").alias("root_rank"), F.col("word").alias("root"))
    roots = _roots(found.where(leads)).join(ends, "root_rank").drop("root_rank")
    return found.join(roots, "rank", "left").select(
        "word", F.when(leads, F.col("form")).alias("form"), F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(leads, F.col("form_n")).alias("form_n"))


def text_forms(rows: DataFrame, text_col: str = "text") -> DataFrame:
    """``word_forms`` of all letter runs in the texts of ``rows``; NULL and empty texts have none."""
    return word_forms(rows.select(F.explode(letter_runs(F.col(text_col))).alias("word")))
