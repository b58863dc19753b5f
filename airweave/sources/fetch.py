"""Retrieval of planned feed requests on the executors, landing each response once.

A request plan is a DataFrame with ``request_id`` and ``url``. Requests are
spread over tasks and fetched there through a *transport*, a picklable
callable from URL to bytes; the raw bytes are appended to a landing table,
and requests already landed are skipped, so retries and reruns never fetch
twice. Parsing happens later, from the landed bytes.
"""

from __future__ import annotations

import hashlib
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LANDED_SCHEMA = "request_id STRING, url STRING, fetched_at TIMESTAMP, ok BOOLEAN, error STRING, body BINARY"


class HttpTransport:
    """Fetch a URL over HTTP(S) with a timeout."""

    def __init__(self, timeout_seconds: float = 60.0):
        self.timeout_seconds = timeout_seconds

    def __call__(self, url: str) -> bytes:
        with urllib.request.urlopen(url, timeout=self.timeout_seconds) as response:
            return response.read()


class FileTransport:
    """Serve URLs from files in a folder, one file per URL named by its SHA-256, for offline runs."""

    def __init__(self, folder: str):
        parsed = urllib.parse.urlparse(folder)
        self.folder = parsed.path if parsed.scheme == "file" else folder

    @staticmethod
    def file_name(url: str) -> str:
        return hashlib.sha256(url.encode("utf-8")).hexdigest()

    def path(self, url: str) -> str:
        return f"{self.folder}/{self.file_name(url)}"

    def __call__(self, url: str) -> bytes:
        with open(self.path(url), "rb") as handle:
            return handle.read()


def _fetch_batches(transport: Callable[[str], bytes]):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for request_id, url in zip(batch["request_id"], batch["url"]):
                fetched_at = datetime.now(timezone.utc).replace(tzinfo=None)
                try:
                    out.append((request_id, url, fetched_at, True, None, transport(url)))
                except Exception as error:
                    out.append((request_id, url, fetched_at, False, f"{type(error).__name__}: {error}", None))
            yield pd.DataFrame(out, columns=["request_id", "url", "fetched_at", "ok", "error", "body"])
    return fetch


def fetch_responses(requests: DataFrame, transport: Callable[[str], bytes], tasks: int | None = None) -> DataFrame:
    """One landed row per request: raw body bytes, or the error when the fetch failed."""
    spread = requests.select("request_id", "url").repartition(tasks) if tasks else requests.select("request_id", "url")
    return spread.mapInPandas(_fetch_batches(transport), LANDED_SCHEMA)


def land_responses(spark: SparkSession, requests: DataFrame, transport: Callable[[str], bytes], landing: str,
                   tasks: int | None = None) -> DataFrame:
    """Fetch the requests not landed yet, append them to ``landing`` and return everything landed.

    Failed fetches are not landed, so a later run retries them.
    """
    try:
        landed = spark.read.schema(LANDED_SCHEMA).parquet(landing)
        todo = requests.join(landed.where("ok").select("request_id"), "request_id", "left_anti")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        todo = requests
    fetched = fetch_responses(todo, transport, tasks).checkpoint(eager=True)
    fetched.where("ok").write.mode("append").parquet(landing)
    return spark.read.schema(LANDED_SCHEMA).parquet(landing)
