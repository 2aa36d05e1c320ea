"""Landing listed sources in the raw zone, from their URLs or from bodies already fetched.

The manifest lists sources as a base URL, a relative URL and a sink name
under the raw zone. Landing runs on executors: the sources are spread over
tasks by sink name (so one sink is only ever written by one task) and each
task writes to shared storage through Arrow's file systems, under a temporary
name first and then renamed, so a retried task leaves no partial file and a
rerun replaces a landed file with identical bytes. A source that can't be
fetched or written reports so in its row and never stops the others.
"""

from __future__ import annotations

import hashlib
import http.client
import urllib.error
import urllib.request
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epilake import session
from epilake.functions.text import is_safe_sink, looks_like_html

MANIFEST_SCHEMA = T.StructType([
    T.StructField("sourceBaseURL", T.StringType(), True),
    T.StructField("sourceRelativeURL", T.StringType(), True),
    T.StructField("sinkFileName", T.StringType(), True),
])

SOURCE_RESULT = "source_url string, sink_file_name string, status string, http_status int, bytes bigint, sha256 string"
BODY_RESULT = "source_url string, sink_file_name string, written_bytes bigint"
CHUNK = 1 << 20
#: How a web page opens, in lower case and behind any white space; the longest comes first.
PAGE_STARTS = (b"<!doctype html", b"<html")
BLANK = b" \t\n\x0b\x0c\r"


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest: a JSON file holding a list of source records, all fields text."""
    return spark.read.schema(MANIFEST_SCHEMA).option("multiLine", True).json(path)


def with_source_url(manifest: DataFrame) -> DataFrame:
    """Add ``source_url`` (base followed directly by relative URL) and ``sink_ok``."""
    return manifest.withColumn(
        "source_url", F.concat(F.col("sourceBaseURL"), F.col("sourceRelativeURL"))
    ).withColumn("sink_ok", is_safe_sink(F.col("sinkFileName")))


class WebPage(ValueError):
    """The source answered with a web page in place of data."""


def data_chunks(body: BinaryIO) -> Iterator[bytes]:
    """The bytes of a body piece by piece; raises :class:`WebPage` before the first piece of a web page."""
    start, held = b"", []
    while len(start) < len(PAGE_STARTS[0]) and (chunk := body.read(CHUNK)):
        held.append(chunk)
        start = (start + chunk).lstrip(BLANK)[: len(PAGE_STARTS[0])]
        if len(held) > 1 and not start:
            yield held.pop(0)  # white space can be written whatever follows: the file only counts once renamed
    if start.lower().startswith(PAGE_STARTS):
        raise WebPage
    yield from held
    while chunk := body.read(CHUNK):
        yield chunk


def write_file(raw_root: str, sink: str, chunks: Iterator[bytes]) -> tuple[int, str]:
    """Write ``<raw_root>/<sink>`` whole or not at all; returns its number of bytes and their SHA-256 digest."""
    from pyarrow import fs

    filesystem, base = fs.FileSystem.from_uri(raw_root)
    target = f"{base.rstrip('/')}/{sink}"
    parent = target.rsplit("/", 1)[0]
    filesystem.create_dir(parent, recursive=True)
    temporary, size, digest = f"{parent}/.landing-{uuid.uuid4().hex}", 0, hashlib.sha256()
    try:
        with filesystem.open_output_stream(temporary) as out:
            for chunk in chunks:
                out.write(chunk)
                digest.update(chunk)
                size += len(chunk)
        filesystem.move(temporary, target)
    except BaseException:
        if filesystem.get_file_info(temporary).type != fs.FileType.NotFound:
            filesystem.delete_file(temporary)
        raise
    return size, digest.hexdigest()


def land_bodies(bodies: DataFrame, raw_root: str) -> DataFrame:
    """Write each ``body`` byte for byte to ``<raw_root>/<sink_file_name>``; one row per source.

    ``written_bytes`` is null where the file couldn't be written. Sink names
    must already be checked safe. Two records naming the same sink are written
    by the same task in turn.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            sizes = []
            for sink, body in zip(pdf["sink_file_name"], pdf["body"], strict=True):
                try:
                    sizes.append(write_file(raw_root, sink, iter([body.encode("utf-8")]))[0])
                except OSError:
                    sizes.append(None)
            yield pdf[["source_url", "sink_file_name"]].assign(written_bytes=pd.array(sizes, "Int64"))

    parts = bodies.select("source_url", "sink_file_name", "body").repartition("sink_file_name")
    return parts.mapInPandas(write, BODY_RESULT)


def _land_url(raw_root: str, url: str, sink: str, timeout: float) -> tuple[str, int | None, int | None, str | None]:
    """Status, HTTP status, bytes and digest of one source."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            code = getattr(response, "status", None) or 200
            if code != 200:
                return "failed", code, None, None
            return "landed", code, *write_file(raw_root, sink, data_chunks(response))
    except WebPage:
        return "html", 200, None, None
    except urllib.error.HTTPError as error:
        return "failed", error.code, None, None
    except urllib.error.URLError:
        return "missing", None, None, None
    except (OSError, ValueError, http.client.HTTPException):
        return "failed", None, None, None


def land_sources(manifest: DataFrame, raw_root: str, timeout: float = 60.0) -> DataFrame:
    """Fetch every source of a manifest and land it in the raw zone; one status row per distinct record.

    Bodies are copied as received, piece by piece, so neither their size nor
    their encoding matters. ``status`` is ``landed``, ``html`` (a web page came
    in place of data), ``failed``, ``missing`` (no answer) or ``invalid_sink``; only landed sources leave
    a file. ``bytes`` and ``sha256``, the digest taken while the bytes are copied, are null for
    all others. Certificates are checked. The sources are fetched once, when this is called.
    """

    def land(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for url, sink, ok in zip(pdf["source_url"], pdf["sinkFileName"], pdf["sink_ok"], strict=True):
                found = ("invalid_sink", None, None, None) if not ok else _land_url(raw_root, url or "", sink, timeout)
                rows.append((url, sink, *found))
            out = pd.DataFrame(rows, columns=["source_url", "sink_file_name", "status", "http_status", "bytes", "sha256"])
            yield out.astype({"http_status": "Int32", "bytes": "Int64"})

    sources = with_source_url(manifest.distinct()).select("source_url", "sinkFileName", "sink_ok")
    return session.cut_lineage(sources.repartition("sinkFileName").mapInPandas(land, SOURCE_RESULT))


def landed_payload_flags(spark: SparkSession, raw_root: str) -> DataFrame:
    """Every file landed under ``raw_root`` with its size and whether it is a web page.

    A page is told by the first line that isn't blank, wherever it stands.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(raw_root).select("path", "length")
    lines = spark.read.option("recursiveFileLookup", True).text(raw_root).where(F.col("value").rlike(r"\S")).select(
        F.col("_metadata.file_path").alias("path"), "value",
        F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id()).alias("place"),
    )
    first = lines.groupBy("path").agg(F.min_by("value", "place").alias("first"))
    return files.join(first, "path", "left").select("path", "length", looks_like_html(F.col("first")).alias("is_html"))
