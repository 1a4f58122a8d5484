"""Web archives: write them, make every record readable on its own, read them back.

Spark's text writer packs a whole file of records into one gzip stream, which
can only be read from its start.  The normaliser inflates such a stream once,
writes every record as a gzip member of its own, and lists the members' places
in an index beside the archive.  Any record can then be read by seeking.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.workspace import fresh_dir

#: Shorter payloads are stored again instead of referring to an equal one.
LEAST_SHARED_BYTES = 100
INDEX = ".index"
INDEX_COLUMNS = "archive string, offset long, length long, record_id string"

_BREAK = "\r\n"
_SAME = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _lines(*lines: Column) -> Column:
    """Header lines, less those that are null, and the empty line that ends them."""
    return F.concat(F.concat_ws(_BREAK, *lines), F.lit(2 * _BREAK))


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write a record per row of ``pages`` (page_id, url, html) into gzip files under ``folder``.

    Of equal payloads of at least ``LEAST_SHARED_BYTES`` the one with the smallest
    page_id is stored; the others refer to it.  A null html is an empty payload
    and a null url leaves out the address.  ``date`` is the time of capture.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), html.alias("html"))
    rows = rows.withColumns({"bytes": F.octet_length("html"), "digest": F.sha2("html", 256)})
    first = pages.select(F.col("page_id").cast("long").alias("first"), F.sha2(html, 256).alias("digest"), F.octet_length(html).alias("bytes"))
    first = first.where(F.col("bytes") >= LEAST_SHARED_BYTES).groupBy("digest").agg(F.min("first").alias("first"), F.count("*").alias("n"))
    rows = rows.join(first.where("n > 1").drop("n"), "digest", "left")
    again = F.col("first") < F.col("page_id")
    name = lambda column: F.concat(F.lit("<urn:page:"), column, F.lit(">"))
    address = F.regexp_replace("url", r"[\x00-\x20]", "%20")
    http = _lines(F.lit("HTTP/1.1 200 OK"), F.lit("Content-Type: text/html; charset=utf-8"), F.concat(F.lit("Content-Length: "), "bytes"))
    block = F.concat(http, F.when(again, "").otherwise(F.col("html")))
    header = _lines(
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), name(F.coalesce(F.col("page_id").cast("string"), F.lit("")))),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), address),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest"),
        F.when(again, F.concat(F.lit("WARC-Refers-To: "), name(F.col("first")))),
        F.when(again, f"WARC-Profile: {_SAME}"),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    )
    records = rows.select(F.concat(header, block).alias("value"))
    records.write.option("compression", "gzip").option("lineSep", 2 * _BREAK).text(folder)


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and inner path of a URI as Spark writes it (``file:/a``) or of a plain path."""
    return fs.FileSystem.from_uri(path.replace(":/", ":///", 1) if ":/" in path and "://" not in path else path)


def _headers(stream) -> dict[str, str] | None:
    """The next header block as lower-case names and values, with the whole text under ""; None at the end."""
    lines = []
    while (line := stream.readline()) and (line.strip() or not lines):
        if line.strip():
            lines.append(line)
    if not lines:
        return None
    fields = (line.decode("utf-8", "replace").partition(":") for line in lines[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields} | {"": b"".join([*lines, b"\r\n"])}


def _normalise(source: str, target: str) -> str:
    """Rewrite one archive as a member per record under ``target``, with its index; return the index's path.

    Both files get their names only when they are whole, so a task that runs
    again or twice leaves the same files.
    """
    store, path = _open(source)
    out, folder = _open(target)
    archive = f"{folder}/{path.rsplit('/', 1)[-1].partition('.')[0]}.warc.gz"
    attempt = f"{folder}/_{uuid.uuid4().hex}"
    offset, places = 0, []
    with store.open_input_stream(path, compression=None) as packed, gzip.open(packed) as stream, out.open_output_stream(attempt, compression=None) as members:
        while (header := _headers(stream)) is not None:
            record = header[""] + stream.read(int(header["content-length"])) + b"\r\n\r\n"
            member = gzip.compress(record, 4, mtime=0)
            members.write(member)
            places.append(f"{offset}\t{len(member)}\t{header['warc-record-id']}\n")
            offset += len(member)
    with out.open_output_stream(attempt + INDEX, compression=None) as index:
        index.write("".join(f"{archive}\t{place}" for place in places).encode())
    out.move(attempt, archive)
    out.move(attempt + INDEX, archive + INDEX)
    return archive + INDEX


def normalise_archives(spark: SparkSession, source: str, target: str) -> int:
    """Normalise every gzip file under ``source`` into the folder ``target``; return how many there were.

    ``target`` must be a folder that all executors share.  One record at a time
    is held in memory.
    """
    out, folder = _open(target)
    out.create_dir(folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([_normalise(p.as_py(), target) for p in batch.column("path")], pa.string())], ["index"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    tasks = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return files.repartition(tasks).mapInArrow(run, "index string").count()


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records listed in the indexes under ``folder``.

    Returns page_id, url, record_type, refers_to, payload (null for revisits),
    payload_bytes and payload_digest, both of the full payload.
    """
    schema = "page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string"
    number = lambda urn: int(digits) if urn and (digits := urn.strip("<>").rpartition(":")[2]) else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = fs.FileSystem.from_uri(folder if "://" in folder else folder.replace(":/", ":///", 1))[0]
        for batch in batches:
            rows, name, archive = [], None, None
            for place in batch.to_pylist():
                if place["archive"] != name:
                    name, archive = place["archive"], store.open_input_file(place["archive"])
                archive.seek(place["offset"])
                header, _, block = zlib.decompress(archive.read(place["length"]), 31).partition(b"\r\n\r\n")
                fields = dict(line.split(": ", 1) for line in header.decode().split(_BREAK)[1:])
                http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
                stored = fields["WARC-Type"] == "response"
                size = len(payload) if stored else int(http.rpartition(b"Content-Length: ")[2])
                digest = hashlib.sha256(payload).hexdigest() if stored else fields["WARC-Payload-Digest"].partition(":")[2]
                rows.append(
                    {
                        "page_id": number(fields["WARC-Record-ID"]),
                        "url": fields.get("WARC-Target-URI"),
                        "record_type": fields["WARC-Type"],
                        "refers_to": number(fields.get("WARC-Refers-To")),
                        "payload": payload if stored else None,
                        "payload_bytes": size,
                        "payload_digest": digest,
                    }
                )
                if sum(len(r["payload"] or b"") for r in rows[-64:]) > 1 << 24 or len(rows) == 64:
                    yield pa.RecordBatch.from_pylist(rows, out)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, out)

    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    out = pa.schema([(column.split()[0], types[column.split()[1]]) for column in schema.split(", ")])
    index = spark.read.schema(INDEX_COLUMNS).csv(f"{folder}/*{INDEX}", sep="\t", quote="")
    return index.mapInArrow(read, schema)


def run_warc(spark, sf_dir: str) -> DataFrame:
    """Archive the pages table, normalise the archives and read them back."""
    whole, single = fresh_dir(spark, "warc-streams"), fresh_dir(spark, "warc")
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), whole)
    normalise_archives(spark, whole, single)
    return read_archives(spark, single).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
