"""WARC archives of web pages: a sharded writer that commits through a manifest, and its reader."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carestar.llm.text import map_rows
from carestar.session import materialize, new_run_dir, shuffle_partitions

_NAMESPACE = uuid.uuid5(uuid.NAMESPACE_URL, "urn:carestar:warc")
_FILE = "file string, n_records bigint, n_bytes bigint"


def _record(page: int | None, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    """One gzip member: a response with its payload, or a revisit that names the page with the same one."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    name = lambda p: f"<urn:uuid:{uuid.uuid5(_NAMESPACE, f'{p} {digest}')}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if original is None else b"")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if original is None else 'revisit'}",
        f"WARC-Record-ID: {name(page)}",
        f"WARC-Date: {date}",
        "WARC-Target-URI: " + " ".join((url or "urn:unknown").split()),
        f"WARC-Payload-Digest: sha1:{digest}",
        f"WARC-Block-Digest: sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if page is not None:
        head.append(f"Page-ID: {page}")
    if original is not None:
        head += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: {name(original)}",
            f"Refers-To-Page-ID: {original}",
        ]
    data = "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    packer = zlib.compressobj(6, wbits=31)  # no time stamp in the header: equal records give equal bytes
    return packer.compress(data) + packer.flush()


def _keys(pages: DataFrame, run: str) -> DataFrame:
    """(page, digest, size, part) of each page, parts being ranges of (page, digest)."""
    keys = pages.select("page", F.sha1("payload").alias("digest"), (F.length("payload") + F.lit(500)).alias("size"))
    ranged = keys.repartitionByRange(shuffle_partitions(pages.sparkSession), "page", "digest")
    return materialize(ranged.withColumn("part", F.spark_partition_id()), f"{run}/keys")


def _shard_starts(keys: DataFrame, shard_bytes: int) -> list[tuple]:
    """The least (page, digest) of each shard but the first, null ids as (False, 0, digest).

    Shards are cut where the bytes of all pages before pass a multiple of
    ``shard_bytes``, so they depend on the pages alone, not on the parts.
    """
    sizes = keys.groupBy("part").agg(F.sum("size").alias("n"))
    # A row per part.
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    order = [F.col("page").isNotNull(), F.coalesce("page", F.lit(0)), F.col("digest")]
    so_far = F.sum("size").over(Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    shard = F.floor((F.col("before") + so_far - F.col("size")) / shard_bytes)
    starts = (
        keys.join(F.broadcast(before), "part")
        .withColumn("shard", shard)
        .groupBy("shard")
        .agg(F.min(F.struct(order[0].alias("known"), order[1].alias("page"), "digest")).alias("start"))
    )
    return sorted(tuple(r.start) for r in starts.collect())[1:]  # one row per shard


def _revisits(keys: DataFrame, min_bytes: int, run: str) -> DataFrame:
    """(page, digest, original): pages whose payload a page with a larger id has too."""
    keys = keys.where((F.col("size") >= min_bytes + 500) & F.col("page").isNotNull()).select("page", "digest")
    shared = keys.groupBy("digest").agg(F.max("page").alias("original"), F.min("page").alias("least")).where("least < original")
    found = keys.join(shared, "digest").where("page < original").select("page", "digest", "original")
    return materialize(found.distinct(), f"{run}/revisits")


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    shard_bytes: int = 1 << 26,
    file_bytes: int = 1 << 25,
    date: str = "1970-01-01T00:00:00Z",
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write a record per page under ``folder``, a new folder that all executors reach; returns the manifest.

    Pages are sorted by id and cut into shards of about ``shard_bytes`` of
    payload, however their ids are spread; each is a task of its own. A
    file ends once it holds ``file_bytes`` compressed. Equal input gives equal
    files. A task writes under temporary names and renames finished files, so
    a repeated task replaces files by the same bytes. The manifest (file,
    n_records, n_bytes), written last, makes them valid.

    Of pages with equal payloads of ``min_revisit_bytes`` or more, the one with
    the largest id is a response and the others revisit it. A null html is an
    empty payload. Pages without an id are responses and come first; repeated
    rows each get a record. Other columns are not archived.
    """
    text = F.coalesce(F.col(html_col).cast("string"), F.lit("")).cast("binary")
    source = pages.select(F.col(id_col).cast("bigint").alias("page"), F.col(url_col).cast("string").alias("url"), text.alias("payload"))
    run = new_run_dir(pages.sparkSession, "archive-keys")
    keys = _keys(source, run)
    revisits, starts = _revisits(keys, min_revisit_bytes, run), _shard_starts(keys, shard_bytes)

    @F.pandas_udf("int")
    def shard(known: pd.Series, page: pd.Series, digest: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(starts, key) for key in zip(known, page, digest)], dtype="int32")

    rows = (
        source.withColumn("digest", F.sha1("payload"))
        .withColumn("shard", shard(F.col("page").isNotNull(), F.coalesce("page", F.lit(0)), "digest"))
        .join(revisits, ["page", "digest"], "left")
        .select("shard", "page", "url", "payload", "original")
        .repartitionById(len(starts) + 1, "shard")
        .sortWithinPartitions("shard", "page", "url", "payload")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pyarrow.fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, done = None, []

        def finish() -> None:
            out["stream"].close()
            store.move(out["temporary"], f"{root}/{out['name']}")
            done.append((out["name"], out["records"], out["bytes"]))

        for batch in batches:
            for shard, *page in zip(*(c.to_pylist() for c in batch.columns)):
                if out and (out["shard"] != shard or out["bytes"] >= file_bytes):
                    finish()
                    out = {"shard": shard, "part": out["part"] + 1 if out["shard"] == shard else 0}
                elif not out:
                    out = {"shard": shard, "part": 0}
                if "stream" not in out:
                    name = f"pages-{shard:06d}-{out['part']:05d}.warc.gz"
                    temporary = f"{root}/.{name}.{uuid.uuid4().hex}"
                    out |= {"name": name, "temporary": temporary, "stream": store.open_output_stream(temporary, compression=None), "records": 0, "bytes": 0}
                data = _record(*page, date)
                out["stream"].write(data)
                out["records"] += 1
                out["bytes"] += len(data)
        if out:
            finish()
        yield pa.RecordBatch.from_arrays(
            [pa.array([d[i] for d in done], t) for i, t in enumerate((pa.string(), pa.int64(), pa.int64()))],
            names=["file", "n_records", "n_bytes"],
        )

    return materialize(rows.mapInArrow(write, _FILE), f"{folder}/manifest")


def _members(data: bytes) -> Iterator[dict]:
    """The records of an archive: header fields by lower-case name, and the block under ''."""
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(data)))
    while line := stream.readline():
        if line.startswith(b"WARC/"):
            fields = {}
            while (line := stream.readline().rstrip(b"\r\n")):
                name, _, value = line.decode().partition(":")
                fields[name.lower()] = value.strip()
            fields[""] = stream.read(int(fields["content-length"]))
            yield fields


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Per record of the files in the manifest: page_id, url, payload (null for revisits), payload_bytes,
    payload_digest, record_type and refers_to. Fails on a payload that doesn't match its digest."""

    def read(files: list) -> Iterator[tuple]:
        for data in files:
            for r in _members(data):
                http, _, payload = r[""].partition(b"\r\n\r\n")
                size = int(next(h for h in http.split(b"\r\n") if h.lower().startswith(b"content-length:")).split(b":")[1])
                digest, kind = r["warc-payload-digest"].removeprefix("sha1:"), r["warc-type"]
                if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                    raise ValueError(f"damaged record {r['warc-record-id']}")
                page, original = (r.get(k) and int(r[k]) for k in ("page-id", "refers-to-page-id"))
                yield page, r["warc-target-uri"], payload if kind == "response" else None, size, digest, kind, original

    manifest = spark.read.parquet(f"{folder}/manifest").select("file")
    name: Column = F.element_at(F.split("path", "/"), -1)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder).join(manifest, name == F.col("file"), "left_semi")
    return map_rows(
        files.select("content"),
        read,
        "page_id bigint, url string, payload binary, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint",
    )
