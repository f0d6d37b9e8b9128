"""Web archives (WARC) written and read through an index.

Writing a table of pages makes archive files and an index with the file, offset and length of every
record, next to its address and payload digest. Reading starts from index rows: they are put in the
order of their offsets, neighbours are fetched as one byte range, and nothing else of a file is read.

Every record is a gzip member of its own. Only members that the index names count, so files left by
lost or repeated tasks do no harm. Folders may be local or in any store that pyarrow can open by address.
"""

from __future__ import annotations

import base64
import datetime
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurefold.session import scratch_path

FILE_BYTES = 1 << 30  # a task begins a new file beyond it
RANGE_BYTES = 8 << 20  # of a file that one task group reads at most, but for a longer record
TASK_BYTES = 128 << 20
GAP_BYTES = 64 << 10  # between records that are still fetched together
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", folder))


def record_id(page: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, str(page))}>"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_record(page: object, url: str | None, payload: bytes, refers_to: object, date: str) -> tuple[bytes, str]:
    """A whole record and its payload digest. A revisit keeps the headers and leaves the payload out."""
    sha = digest(payload)
    revisit = refers_to is not None
    block = HTTP.format(len(payload)).encode() + (b"" if revisit else payload)
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": record_id(page), "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s+", "%20", url or "about:blank"), "WARC-Payload-Digest": f"sha1:{sha}",
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block)),
    }
    if revisit:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": record_id(refers_to), "Refers-To-Page": str(refers_to)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 3, mtime=0), sha


def parse_record(member: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """The fields of a record, those of the HTTP head in it, and its payload."""
    read = lambda head: dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = read(head)
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, read(http), payload


def revisited(pages: DataFrame, min_bytes: int) -> DataFrame:
    """``(page, sha, refers_to)`` of pages whose payload a page with a smaller number has."""
    path = scratch_path(pages.sparkSession, "payloads")
    large = pages.where(F.octet_length("payload") >= min_bytes)
    large.select("page", F.sha1("payload").alias("sha")).write.parquet(path)
    payloads = pages.sparkSession.read.parquet(path)
    firsts = payloads.groupBy("sha").agg(F.min("page").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    again = payloads.join(firsts.select("sha", "refers_to"), "sha").where("page > refers_to or page is null").distinct()
    path = scratch_path(pages.sparkSession, "revisits")
    again.write.parquet(path)  # its size then tells the planner whether the pages have to move
    return pages.sparkSession.read.parquet(path)


def write_archives(
    pages: DataFrame, folder: str, min_bytes: int = 0, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html"
) -> DataFrame:
    """Write a record per row below ``folder`` and return the index of the records.

    The index has ``page, file, offset, length, url, digest``. Of equal payloads from ``min_bytes`` bytes
    on, the row with the smallest id becomes a response and the others revisit it; null ids come last.
    Rows repeated with the smallest id are responses all. A null payload counts as empty, a null address
    is written as ``about:blank``.
    """
    date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(
        F.col(id_col).alias("page"), F.col(url_col).alias("url"), F.coalesce(F.col(payload_col), F.lit("")).cast("binary").alias("payload"))
    again = revisited(rows, min_bytes).select(F.col("page").alias("again"), "sha", "refers_to")
    rows = rows.join(again, F.col("page").eqNullSafe(F.col("again")) & (F.sha1("payload") == F.col("sha")), "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        store.create_dir(root, recursive=True)
        out, name = None, ""
        try:
            for batch in batches:
                index = []
                for page, url, payload, refers_to in zip(*(batch[c].to_pylist() for c in ("page", "url", "payload", "refers_to"))):
                    if out is None or out.tell() > FILE_BYTES:
                        if out is not None:
                            out.close()
                        name = f"{uuid.uuid4().hex}.warc.gz"
                        out = store.open_output_stream(f"{root}/{name}", compression=None)
                    member, sha = make_record(page, url, payload, refers_to, date)
                    index.append((name, out.tell(), len(member), sha))
                    out.write(member)
                names, offsets, lengths, shas = zip(*index) if index else ((), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch["page"], pa.array(names, pa.string()), pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64()), batch["url"], pa.array(shas, pa.string())],
                    ["page", "file", "offset", "length", "url", "digest"])
        finally:
            if out is not None:
                out.close()

    kind = pages.schema[id_col].dataType.simpleString()
    columns = f"page {kind}, file string, offset long, length long, url string, digest string"
    path = scratch_path(pages.sparkSession, "warc-index")
    rows.select("page", "url", "payload", "refers_to").mapInArrow(run, columns).write.parquet(path)
    return pages.sparkSession.read.parquet(path)


def read_records(index: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records that the index rows name, read from the archives.

    ``page, url, record_type, refers_to, payload_bytes, payload_digest, payload``: length and digest of a
    response are those of the payload read, of a revisit those its head states for the full payload. A
    revisit has no payload, nor has any row if ``payloads`` is false.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        for batch in batches:
            files, offsets = batch["file"].to_pylist(), batch["offset"].to_numpy()
            ends = offsets + batch["length"].to_numpy()
            rows, first = [], 0
            for i in range(1, len(files) + 1):
                near = i < len(files) and files[i] == files[first] and offsets[i] <= ends[i - 1] + GAP_BYTES and ends[i] - offsets[first] <= RANGE_BYTES
                if near:
                    continue
                with store.open_input_file(f"{root}/{files[first]}") as file:
                    data = file.read_at(int(ends[i - 1] - offsets[first]), int(offsets[first]))
                for a, b in zip(offsets[first:i] - offsets[first], ends[first:i] - offsets[first]):
                    fields, http, payload = parse_record(data[a:b])
                    whole = fields["WARC-Type"] == "response"
                    rows.append((
                        fields["WARC-Target-URI"], fields["WARC-Type"], fields.get("Refers-To-Page"), len(payload) if whole else int(http["Content-Length"]),
                        digest(payload) if whole else fields["WARC-Payload-Digest"].removeprefix("sha1:"), payload if whole and payloads else None))
                first = i
            kinds = (pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary())
            columns = zip(*rows) if rows else [()] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [batch["page"], *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["page", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"])

    part = F.expr(f"offset div {RANGE_BYTES}")
    # index rows are small, so tasks are numbered by the bytes they will fetch
    size = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, size // TASK_BYTES)
    ordered = index.select("page", "file", "offset", "length").repartition(tasks, "file", part).sortWithinPartitions("file", "offset")
    kind = index.schema["page"].dataType.simpleString()
    read = ordered.mapInArrow(
        run, f"page {kind}, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary")
    return read.withColumn("refers_to", F.col("refers_to").cast(kind))
