"""Web archives of pages, with an index merged from sorted runs.

Tasks write WARC files to the shared folder, one gzip member per record, and
each hands back a run of captures sorted by URL key, time and record. The runs
are cut into the same ranges of keys; in each range, a loser tree merges the
runs, and the ranges in order are the capture history of the whole archive.
Pages whose bytes were seen before are stored as revisits.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterable, Iterator
from urllib.parse import quote, urlsplit
from uuid import uuid4

import pandas as pd
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwise.llm.common import written
from tabwise.session import new_run_dir
from tabwise.sources.tables import read_table

CAPTURE = "urlkey string, time string, record string, type string, file string, offset long, length long"
COLUMNS = [c.split()[0] for c in CAPTURE.split(", ")]
ORDER = ["urlkey", "time", "record"]
#: Captures that one task merges, about 200 MB of them, however many there are in all.
MERGED_CAPTURES = 500_000
#: Payloads that a reading task hands on together, unless a single one is larger.
READ_BYTES = 16 << 20


class LoserTree:
    """Merges sorted iterators; each step replays one path from a leaf to the root.

    Inner nodes hold the loser of the match below them, so the next smallest
    row takes as many comparisons as the tree is high.
    """

    def __init__(self, runs: list[Iterable[tuple]]):
        self.runs = [iter(r) for r in runs]
        self.heads = [next(r, None) for r in self.runs]
        self.losers = [-1] * max(len(runs), 1)
        self.winner = self._play(1) if len(runs) > 1 else 0

    def _beats(self, a: int, b: int) -> bool:
        """An exhausted run loses; of equal rows, the one of the earlier run wins."""
        x, y = self.heads[a], self.heads[b]
        return x is not None and (y is None or (x, a) < (y, b))

    def _play(self, node: int) -> int:
        if node >= len(self.runs):
            return node - len(self.runs)
        a, b = self._play(2 * node), self._play(2 * node + 1)
        winner, self.losers[node] = (a, b) if self._beats(a, b) else (b, a)
        return winner

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and (row := self.heads[self.winner]) is not None:
            yield row
            at = self.winner
            self.heads[at] = next(self.runs[at], None)
            node = (at + len(self.runs)) // 2
            while node:
                if self._beats(self.losers[node], at):
                    self.losers[node], at = at, self.losers[node]
                node //= 2
            self.winner = at


def url_key(url: str) -> str:
    """The URL with its host turned round, so that a site's pages sort together."""
    try:
        parts = urlsplit(url.strip())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url.lower()
    path = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
    return ",".join(reversed(host.split("."))) + ")" + path.lower()


def _opened(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of the shared folder and the path in it."""
    if folder.startswith("file:/") and not folder.startswith("file:///"):
        folder = folder.removeprefix("file:")
    return pyarrow.fs.FileSystem.from_uri(folder)


#: Characters that can't stand in a record's header. In a URL they are written as %0A and the like.
CONTROL = re.compile(r"[\x00-\x1F\x7F]")


def _record(page: tuple, time: str) -> bytes:
    """One WARC record. A revisit has the header of the page's response, but not its bytes."""
    name, url, html, digest, first = page
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    block = http if first else http + html
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if first else 'response'}", f"WARC-Record-ID: <{name}>",
            f"WARC-Target-URI: {CONTROL.sub(lambda c: quote(c[0]), url)}", f"WARC-Date: {time}", f"WARC-Payload-Digest: sha1:{digest}"]
    if first:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <{first}>"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _name(id_col: str, row_col: str) -> Column:
    """The record's name, from which the page's identifier can be read back."""
    return F.concat(F.lit("urn:page:"), F.col(row_col).cast("string"), F.coalesce(
        F.concat(F.lit(":"), F.url_encode(F.col(id_col).cast("string"))), F.lit("")))


def write_archive(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                  time: str = "2000-01-01T00:00:00Z", revisit_bytes: int = 0) -> DataFrame:
    """Writes the pages as WARC files; returns their captures in order of URL key and time.

    Of pages with the same bytes, at least ``revisit_bytes`` of them, the one with
    the smallest identifier (NULL last) is a response and the others revisit it.
    Files of a task that was lost or repeated are left over, but in no capture.
    """
    spark = pages.sparkSession
    rows = written(pages.select(F.col(id_col).alias("id"), F.coalesce(url_col, F.lit("")).alias("url"),
                                F.coalesce(html_col, F.lit("")).cast("binary").alias("html"),
                                F.monotonically_increasing_id().alias("row")).withColumn("digest", F.sha1("html")), "warc_pages")
    named = rows.withColumn("name", _name("id", "row"))
    firsts = (named.where(F.octet_length("html") >= revisit_bytes).groupBy("digest")
                   .agg(F.min(F.struct(F.col("id").isNull(), "id", "row", "name"))["name"].alias("first"), F.count("*").alias("n"))
                   .where("n > 1"))
    linked = named.join(firsts, "digest", "left").select(
        "name", "url", "html", F.when(F.col("first") != F.col("name"), F.col("first")).alias("first"))
    folder = new_run_dir(spark, "warc")

    def archived(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, path = _opened(folder)
        file, run, offset = f"{path}/{uuid4().hex}.warc.gz", [], 0
        files.create_dir(path)
        with files.open_output_stream(file, compression=None) as out:
            for batch in batches:
                for name, url, html, first in batch.itertuples(index=False, name=None):
                    digest = base64.b32encode(hashlib.sha1(html).digest()).decode()
                    member = gzip.compress(_record((name, url, html, digest, first), time), 4, mtime=0)
                    out.write(member)
                    run.append((url_key(url), time, name, "revisit" if first else "response", file, offset, len(member)))
                    offset += len(member)
        yield pd.DataFrame(sorted(run), columns=COLUMNS)

    runs = written(linked.mapInPandas(archived, CAPTURE), "warc_runs")
    return merged_runs(runs).checkpoint()  # keeps the order of its partitions, as files read back wouldn't


def merged_runs(runs: DataFrame) -> DataFrame:
    """All captures in order, over all partitions. The captures of a file are a sorted run."""
    def merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        whole = pd.concat([b for b in batches if len(b)] or [pd.DataFrame(columns=COLUMNS)])
        parts = [list(part.itertuples(index=False, name=None)) for _, part in whole.groupby("file", sort=True)]
        yield pd.DataFrame(LoserTree(parts), columns=COLUMNS)

    ranges = max(int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-runs.count() // MERGED_CAPTURES))
    return runs.repartitionByRange(ranges, *ORDER).sortWithinPartitions("file", *ORDER).mapInPandas(merged, CAPTURE)


def read_archive(captures: DataFrame) -> DataFrame:
    """Reads the records of ``captures`` from their files.

    Returns ``record``, ``type``, ``refers_to`` (a record), ``url``, ``payload_bytes``,
    ``payload_digest`` and the ``payload``, which is NULL for a revisit. Each file
    is read from front to back by one task, with only some payloads in memory.
    """
    columns = ["record", "type", "refers_to", "url", "payload_bytes", "payload_digest", "payload"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, _ = _opened(folder)
        for batch in batches:
            for file, wanted in batch.groupby("file"):
                with io.BufferedReader(files.open_input_file(file), 1 << 20) as source:
                    rows, held = [], 0
                    for offset, length in zip(wanted["offset"], wanted["length"]):
                        source.seek(offset)
                        rows.append(_parsed(gzip.decompress(source.read(length))))
                        held += len(rows[-1][-1] or b"")
                        if held >= READ_BYTES:
                            yield pd.DataFrame(rows, columns=columns)
                            rows, held = [], 0
                    yield pd.DataFrame(rows, columns=columns)

    folder = new_run_dir(captures.sparkSession, "warc")
    # With their number given, the partitions aren't merged for being small: the files behind them are large.
    tasks = max(captures.select("file").distinct().count(), 1)
    return captures.select("file", "offset", "length").repartition(tasks, "file").sortWithinPartitions("file", "offset").mapInPandas(
        read, "record string, type string, refers_to string, url string, payload_bytes long, payload_digest string, payload binary")


def _parsed(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(next(line for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")).split(b":")[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"{fields['WARC-Record-ID']} is damaged")
    return (fields["WARC-Record-ID"][1:-1], fields["WARC-Type"], fields.get("WARC-Refers-To", "<>")[1:-1] or None,
            fields["WARC-Target-URI"], size, digest, None if revisit else payload)


def page_archive(spark: SparkSession, table_dir: str) -> DataFrame:
    """All ``pages`` written to an archive and read back from it; repeated rows each have a record."""
    pages = read_table(spark, table_dir, "pages")
    found = read_archive(write_archive(pages))

    def page(record: str) -> Column:
        return F.url_decode(F.nullif(F.split_part(F.col(record), F.lit(":"), F.lit(4)), F.lit(""))).cast(pages.schema["page_id"].dataType)

    return found.select(page("record").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"),
                        page("refers_to").alias("refers_to"))
