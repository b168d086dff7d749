"""Benchmark passages in documents, found by winnowing.

Every run of ``gram`` words is hashed, and each window of consecutive words
keeps its smallest hash. Equal windows keep equal hashes, so any passage that a
document shares with a benchmark item over a whole window shows up in a join of
the kept hashes, of which there are far fewer than words. The windows behind a
hit are then compared word by word and joined into spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwise.llm.common import ascii_lower, row_key, written
from tabwise.sources.tables import read_table

#: What stands between words: all of ASCII but digits and letters (in lower case).
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Benchmark windows sent to all executors at once, about 200 bytes each. More
#: windows are taken in blocks of this size, one pass over the documents each.
BLOCK_WINDOWS = 500_000


def words(text: Column) -> Column:
    """The words of a text; none for NULL."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), "")


def _fingerprints(rows: DataFrame, length: int, gram: int) -> DataFrame:
    """One row for each run of windows that keep the same hash.

    ``rows`` has ``words``; added are the ``minimum`` and the windows ``begin``
    to ``end``, by the position of their first word, from 1. A window spans
    ``length`` words, and so ``length - gram + 1`` hashes.
    """
    hashes = F.transform(_up_to(F.size("words") - gram + 1), lambda i: F.xxhash64(*_next("words", i, gram)))
    minima = F.transform(_up_to(F.size("_hashes") - (length - gram)),
                         lambda i: F.array_min(F.array(*_next("_hashes", i, length - gram + 1))))
    starts = F.filter(_up_to(F.size("_minima")), lambda i: (i == 1) | (
        F.get("_minima", i - 1) != F.get("_minima", F.greatest(i - 2, F.lit(0)))))
    runs = F.transform("_starts", lambda i, n: F.struct(
        F.get("_minima", i - 1).alias("minimum"), i.alias("begin"),
        F.coalesce(F.get("_starts", n + 1) - 1, F.size("_minima")).alias("end")))
    # Each step is a column of its own, used twice or more by the next, so that
    # it is computed once. explode() would have the optimizer repeat all of them
    # in a filter on the table; explode_outer() doesn't.
    return (rows.withColumn("_hashes", hashes).withColumn("_minima", minima).withColumn("_starts", starts)
                .withColumn("_runs", runs).withColumn("_run", F.explode_outer("_runs"))
                .select(*rows.columns, "_run.*").where("begin is not null"))


def _up_to(n: Column) -> Column:
    """1 to n; empty for n below 1."""
    return F.when(n >= 1, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))


def _next(array: str, begin: Column, n: int) -> list[Column]:
    """``n`` elements from position ``begin`` on, each read in constant time.

    slice() would copy the whole array every time.
    """
    return [F.get(array, begin + (i - 1)) for i in range(n)]


def _phrase(begin: Column, length: int) -> Column:
    return F.concat_ws(" ", *_next("words", begin, length))


def benchmark_windows(items: DataFrame, window: int, gram: int) -> DataFrame:
    """The distinct windows of all items: length, minimum, phrase, the items that have it and ``list``, a digest of these.

    ``items`` has ``item`` and ``words``. An item shorter than ``window`` is one
    window of its own length.
    """
    lengths = [r[0] for r in items.select(F.least(F.size("words"), F.lit(window)).alias("n")).where("n > 0").distinct().collect()]
    found = None
    for length in sorted(lengths):
        own = items if length == window else items.where(F.size("words") == length)
        each = (_fingerprints(own, length, _gram(length, window, gram))
                .withColumn("begin", F.explode(F.sequence("begin", "end")))
                .select(F.lit(length).alias("length"), "minimum", _phrase(F.col("begin"), length).alias("phrase"), "item"))
        found = each if found is None else found.unionAll(each)
    if found is None:
        return items.sparkSession.createDataFrame([], "length int, minimum long, phrase string, items array<string>, list string")
    return (found.groupBy("length", "minimum", "phrase").agg(F.array_sort(F.collect_set("item")).alias("items"))
                 .withColumn("list", F.md5(F.to_json("items"))))


def _gram(length: int, window: int, gram: int) -> int:
    """A short item has one window, hashed as a whole."""
    return gram if length == window else length


def _hits(documents: DataFrame, windows: DataFrame, length: int, gram: int) -> DataFrame:
    """Where the windows of one length occur: key, first and last word, and the digest of the items' list."""
    known = F.broadcast(windows.select("minimum").distinct())
    return (_fingerprints(documents, length, gram)
            .join(known, "minimum", "left_semi")
            .withColumn("begin", F.explode(F.sequence("begin", "end")))
            .select("key", "begin", _phrase(F.col("begin"), length).alias("phrase"))
            .join(F.broadcast(windows.select("phrase", "list")), "phrase")
            .select("key", F.struct("begin", (F.col("begin") + length - 1).alias("end")).alias("hit"), "list"))


def contaminated_rows(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text", window: int = 10, gram: int = 7,
                      block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """The documents that hold a window of ``window`` words of a benchmark item.

    Returns ``key`` (see ``common.row_key``; repeated rows have one key), ``hits``
    (the positions of all words in such windows, from 1, in order) and
    ``items`` (the identifiers of the items as strings, in order). Items without
    an identifier count as hits but aren't listed.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), words(F.col(item_text_col)).alias("words"))
    known = written(benchmark_windows(items, window, gram), "benchmark_windows")
    rows = documents.select(row_key(id_col, text_col).alias("key"), words(F.col(text_col)).alias("words"))
    found = None
    for length, count in sorted((r["length"], r["count"]) for r in known.groupBy("length").count().collect()):
        blocks = -(-count // block_windows)
        for block in range(blocks):
            part = known.where((F.col("length") == length) & (F.pmod(F.xxhash64("phrase"), F.lit(blocks)) == block))
            each = _hits(rows, part, length, _gram(length, window, gram))
            found = each if found is None else found.unionAll(each)
    if found is None:
        return rows.select("key", F.array().cast("array<int>").alias("hits"), F.array().cast("array<string>").alias("items")).limit(0)
    # Lists of items join last and once each, as a phrase of many items would make every block of windows large.
    lists = known.select("list", "items").dropDuplicates(["list"])
    return (found.groupBy("key", "list").agg(F.collect_set("hit").alias("hits")).join(lists, "list")
                 .groupBy("key").agg(F.flatten(F.collect_list("hits")).alias("hits"), F.flatten(F.collect_list("items")).alias("items"))
                 .select("key", F.array_sort(F.array_distinct(F.flatten(F.transform(
                     "hits", lambda h: F.sequence(h["begin"], h["end"]))))).alias("hits"),
                     F.array_sort(F.array_distinct("items")).alias("items")))


def spans(positions: Column) -> Column:
    """Sorted word positions as spans from first to last word."""
    begins = F.filter(positions, lambda p, i: (i == 0) | (F.get(positions, F.greatest(i - 1, F.lit(0))) != p - 1))
    ends = F.filter(positions, lambda p, i: F.coalesce(F.get(positions, i + 1) != p + 1, F.lit(True)))
    return F.zip_with(begins, ends, lambda b, e: F.struct(b.alias("begin"), e.alias("end")))


def find_contamination(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       **options) -> DataFrame:
    """One row per document: identifier, n_words, n_hit, ``spans`` and ``items``.

    ``options`` are those of ``contaminated_rows``. A NULL or wordless text has
    no words and no hits; repeated rows each get their row. Columns besides the
    named ones are ignored, and empty tables give an empty result or no hits.
    """
    found = contaminated_rows(documents, benchmark, id_col, text_col, **options)
    n_words = F.size(F.array_remove(F.split(F.coalesce(text_col, F.lit("")), BETWEEN_WORDS_ANY_CASE), ""))
    return (documents.select(F.col(id_col), row_key(id_col, text_col).alias("key"), n_words.cast("long").alias("n_words"))
            .join(found, "key", "left")
            .select(id_col, "n_words", F.coalesce(F.size("hits"), F.lit(0)).cast("long").alias("n_hit"),
                    spans(F.coalesce("hits", F.array().cast("array<int>"))).alias("spans"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


#: As BETWEEN_WORDS, for text whose letters have either case.
BETWEEN_WORDS_ANY_CASE = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      **options) -> DataFrame:
    """The documents without a hit, with all their columns; see ``contaminated_rows``."""
    found = contaminated_rows(documents, benchmark, id_col, text_col, **options)
    return (documents.select(row_key(id_col, text_col).alias("_key"), F.struct("*").alias("_row"))
                     .join(found.select(F.col("key").alias("_key")), "_key", "left_anti").select("_row.*"))


def benchmark_contamination(spark: SparkSession, table_dir: str) -> DataFrame:
    """How much of each of the ``documents`` is in ``benchmark``."""
    found = find_contamination(read_table(spark, table_dir, "documents"), read_table(spark, table_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "spans")
