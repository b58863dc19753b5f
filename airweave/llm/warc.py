"""Web archives as seekable Zstandard bundles.

Each task packs its pages into bundles of WARC records. Records share
independent Zstandard frames of about ``FRAME_BYTES``, and a seek table in a
skippable frame at the end lists the frames' sizes, so a reader decompresses
only the frames it needs. The returned index maps each record to its bundle,
frame and offset within the frame.

Of pages with equal payloads of at least ``min_revisit_bytes``, the one with the
largest ``page_id`` is stored as a response; the others become revisit records
that refer to it. Repeated rows of that page are all responses. A null ``html``
is an empty payload, and pages without an id count as the smallest.

A bundle's name is new for every task attempt, and the index names only bundles
of attempts that ended well, so lost executors leave at most unused files.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airweave.llm.tables import read_table, written
from airweave.session import work_dir

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 64 << 20

# The seekable format's skippable frame number and its footer's magic number.
_SEEK_FRAME = 0x184D2A5E
_SEEK_MAGIC = 0x8F92EAB1

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = "page_id long, file string, frame int, offset int, length int"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the payload's HTTP headers but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\r\n]+", " ", url or ""),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": _REVISIT_PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode("utf-8", "surrogatepass") + b"\r\n" + block + b"\r\n\r\n"


def parse_record(raw: bytes) -> dict[str, str | bytes]:
    """Header fields by name, and ``payload``, of a record written by ``record``."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "surrogatepass").split("\r\n")[1:]
    fields: dict[str, str | bytes] = dict(line.split(": ", 1) for line in lines)
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    fields["payload"] = payload
    fields["payload_bytes"] = re.search(rb"Content-Length: (\d+)", http)[1].decode()
    return fields


class Bundle:
    """Frames of records, gathered in memory until the bundle is stored."""

    def __init__(self) -> None:
        self.name = f"{uuid.uuid4().hex}.warc.zst"
        self.frames: list[bytes] = []
        self.sizes: list[tuple[int, int]] = []
        self.open = bytearray()
        self.size = 0

    def add(self, raw: bytes) -> tuple[int, int]:
        """The frame and offset where the record now lies."""
        if self.open and len(self.open) + len(raw) > FRAME_BYTES:
            self.close_frame()
        place = len(self.frames), len(self.open)
        self.open += raw
        self.size += len(raw)
        return place

    def close_frame(self) -> None:
        packed = zstandard.ZstdCompressor(level=3).compress(bytes(self.open))
        self.frames.append(packed)
        self.sizes.append((len(packed), len(self.open)))
        self.open = bytearray()

    def store(self, folder: str) -> None:
        if self.open:
            self.close_frame()
        table = b"".join(struct.pack("<II", *size) for size in self.sizes)
        table += struct.pack("<IBI", len(self.sizes), 0, _SEEK_MAGIC)
        system, path = file_system(folder)
        with system.open_output_stream(f"{path}/{self.name}", compression=None) as file:
            for part in (*self.frames, struct.pack("<II", _SEEK_FRAME, len(table)), table):
                file.write(part)


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", folder))


def frame_places(file: object, size: int) -> list[tuple[int, int]]:
    """Start and packed size of each frame of an open bundle of ``size`` bytes, from its seek table."""
    file.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != _SEEK_MAGIC:
        raise ValueError("the bundle has no seek table")
    file.seek(size - 9 - 8 * count)
    places, at = [], 0
    for packed, _ in struct.iter_unpack("<II", file.read(8 * count)):
        places.append((at, packed))
        at += packed
    return places


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages(page_id, url, html)`` as bundles in ``folder``; returns the index.

    ``folder`` must be shared by all executors. ``date`` is the capture time
    that the records carry.
    """
    plain = pages.selectExpr("page_id", "url", "coalesce(html, '') AS html").withColumn("digest", F.sha1("html"))
    copied = (
        plain.where(F.octet_length("html") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("newest"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "newest")
    )
    marked = plain.join(copied, "digest", "left").selectExpr(
        "page_id", "url", "html", "CASE WHEN NOT page_id <=> newest THEN newest END AS refers_to"
    )
    file_system(folder)[0].create_dir(file_system(folder)[1])

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bundle, rows = Bundle(), []
        for batch in batches:
            ids, refers = (batch[c].astype("Int64") for c in ("page_id", "refers_to"))
            for page_id, url, html, refers_to in zip(ids, batch["url"], batch["html"], refers, strict=True):
                page = None if page_id is pd.NA else int(page_id)
                original = None if refers_to is pd.NA else int(refers_to)
                raw = record(page, url, html.encode("utf-8", "surrogatepass"), original, date)
                rows.append((page, bundle.name, *bundle.add(raw), len(raw)))
                if bundle.size >= BUNDLE_BYTES:
                    bundle.store(folder)
                    yield _index_rows(rows)
                    bundle, rows = Bundle(), []
        if rows:
            bundle.store(folder)
            yield _index_rows(rows)

    return written(marked.mapInPandas(pack, _INDEX), "warc-index")


def _index_rows(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["page_id", "file", "frame", "offset", "length"]).astype({"page_id": "Int64"})


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` names, read back from the bundles in ``folder``."""

    def unpack(rows: pd.DataFrame) -> pd.DataFrame:
        system, path = file_system(folder)
        path = f"{path}/{rows['file'].iloc[0]}"
        found = []
        with system.open_input_file(path) as file:
            places = frame_places(file, system.get_file_info(path).size)
            for frame, held in rows.groupby("frame"):
                start, packed = places[frame]
                file.seek(start)
                content = zstandard.ZstdDecompressor().decompress(file.read(packed))
                for offset, length in zip(held["offset"], held["length"], strict=True):
                    found.append(_read_row(parse_record(content[offset : offset + length])))
        columns = ["page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        return pd.DataFrame(found, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})

    schema = """page_id long, url string, payload binary, payload_bytes long, payload_digest string,
        record_type string, refers_to long"""
    return index.groupBy("file").applyInPandas(unpack, schema)


def _read_row(fields: dict) -> tuple:
    page, original = (fields.get(name, "").strip("<>").removeprefix("urn:page:") for name in ("WARC-Record-ID", "WARC-Refers-To"))
    return (
        int(page) if page else None,
        fields["WARC-Target-URI"],
        fields["payload"] if fields["WARC-Type"] == "response" else None,
        int(fields["payload_bytes"]),
        fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        fields["WARC-Type"],
        int(original) if original else None,
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to archives and read back, with its payload's size and digest and its record's type."""
    archive = work_dir(spark, "warc")
    index = write_archives(read_table(spark, folder, "pages"), archive)
    return read_archives(index, archive).drop("payload", "url")
