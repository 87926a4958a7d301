"""Web archives: WARC records in ZIP packages, written by partition and read by range.

A package is a ZIP file with stored members: archive/data.warc.gz, whose records are compressed one by
one, indexes/index.cdxj, with each record's offset and size, and datapackage.json. The reader looks up
the members in the ZIP directory (also the 64-bit one), reads the index, and then fetches single records
by their byte range; nothing is unpacked.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import zipfile
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skypulse.llm.storage import stored

PACKAGE_BYTES = 1 << 30
DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
RECORD_TYPE = ("record_id string, record_type string, url string, refers_to string, payload_bytes bigint, "
               "payload_digest string, payload binary")


def open_folder(uri: str):
    """The Arrow file system of a URI or path, and the path in it."""
    from pyarrow import fs

    if uri.startswith("file:"):
        uri = "/" + uri[5:].lstrip("/")
    return (fs.LocalFileSystem(), uri) if uri.startswith("/") else fs.FileSystem.from_uri(uri)


def warc_record(record_id: str, url: str, payload: bytes, refers_to: str | None = None, date: str = "1970-01-01T00:00:00Z") -> bytes:
    """One response record, or a revisit record, which has the payload's headers but not the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{quote(record_id, safe='')}>",
             f"WARC-Target-URI: {quote(url, safe=';/?:@&=+$,#%~[]!*()')}", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{quote(refers_to, safe='')}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(raw: bytes) -> dict:
    """The fields of RECORD_TYPE of one record; the payload's size and digest are taken from it if it is there."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode().split("\r\n")[1:])}
    http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
    name = lambda key: unquote(fields[key][len("<urn:page:"):-1]) if key in fields else None
    out = {"record_id": name("warc-record-id"), "record_type": fields["warc-type"], "url": unquote(fields["warc-target-uri"]),
           "refers_to": name("warc-refers-to"), "payload_digest": fields["warc-payload-digest"].partition(":")[2], "payload": None}
    said = {k.lower(): v for k, _, v in (line.partition(":") for line in http.decode().split("\r\n")[1:])}
    out["payload_bytes"] = int(said["content-length"])
    if out["record_type"] == "response":
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if (len(payload), digest) != (out["payload_bytes"], out["payload_digest"]):
            raise ValueError(f"the payload of record {out['record_id']} does not fit its digest")
        out["payload"] = payload
    return out


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   least_bytes: int = 0) -> DataFrame:
    """Write a record for each page to packages below `folder`; returns (path, records) of each package.

    Of pages with equal payloads of at least `least_bytes` bytes, the one with the smallest id keeps the
    payload; the others become revisit records that refer to it. Rows that repeat the smallest id all keep
    it, and so do rows of a group that has no id. Null payloads and URLs count as empty.

    A package appears under its name when it is complete, and a task that runs again writes the same name.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).alias("id"), F.coalesce(F.col(url_col), F.lit("")).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    firsts = (pages.select(F.col(id_col).alias("id"), payload.alias("payload")).where(F.length("payload") >= least_bytes)
              .groupBy(F.sha1("payload").alias("digest")).agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1"))
    told = rows.join(firsts, "digest", "left").select(
        F.coalesce(F.col("id").cast("string"), F.lit("")).alias("id"), "url", "payload",
        F.when(F.col("id").isNull() | (F.col("id") != F.col("first")), F.col("first").cast("string")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task = TaskContext.get()
        system, base = open_folder(folder)
        system.create_dir(base, recursive=True)
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        number, row = 0, next(rows, None)
        while row is not None:
            name = f"part-{task.partitionId():06d}-{number:04d}.wacz"
            draft = f"{base}/.{name}.{task.taskAttemptId()}"
            index, at = [], 0
            with system.open_output_stream(draft) as file, zipfile.ZipFile(file, "w", zipfile.ZIP_STORED) as package:
                with package.open(DATA, "w", force_zip64=True) as data:
                    while row is not None and at < PACKAGE_BYTES:
                        record = zlib.compress(warc_record(*row), 4, wbits=31)
                        data.write(record)
                        index.append(f"{quote(row[0], safe='')} {json.dumps({'offset': at, 'length': len(record)})}\n")
                        at += len(record)
                        row = next(rows, None)
                package.writestr(INDEX, "".join(index))
                package.writestr("datapackage.json", json.dumps({"profile": "data-package", "resources": [{"path": DATA}, {"path": INDEX}]}))
            system.move(draft, f"{base}/{name}")
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([len(index)])], ["path", "records"])
            number += 1

    return stored(told.mapInArrow(write, "path string, records bigint"), "packages")


def zip_members(file: BinaryIO, size: int) -> dict[str, tuple[int, int]]:
    """(offset, size) of the content of each stored member, by the ZIP directory at the file's end."""
    def read(at: int, n: int) -> bytes:
        file.seek(at)
        return file.read(n)

    tail_at = max(0, size - 65_557)
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file")
    count, length, start = struct.unpack("<HII", tail[end + 10:end + 20])
    locator = read(tail_at + end - 20, 20) if tail_at + end >= 20 else b""
    if locator[:4] == b"PK\x06\x07":
        wide = read(struct.unpack("<Q", locator[8:16])[0], 56)
        count, length, start = struct.unpack("<QQQ", wide[32:56])
    directory, at, out = read(start, length), 0, {}
    for _ in range(count):
        if directory[at:at + 4] != b"PK\x01\x02":
            raise ValueError("the ZIP directory is damaged")
        method, = struct.unpack("<H", directory[at + 10:at + 12])
        packed, full, n_name, n_extra, n_note = struct.unpack("<IIHHH", directory[at + 20:at + 34])
        header, = struct.unpack("<I", directory[at + 42:at + 46])
        name = directory[at + 46:at + 46 + n_name].decode()
        extra = directory[at + 46 + n_name:at + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, n = struct.unpack("<HH", extra[:4])
            if kind == 1:  # 64-bit values, for those fields that are all ones
                wide, k = extra[4:4 + n], 0
                if full == 0xFFFFFFFF:
                    k += 8
                if packed == 0xFFFFFFFF:
                    packed, k = struct.unpack("<Q", wide[k:k + 8])[0], k + 8
                if header == 0xFFFFFFFF:
                    header, = struct.unpack("<Q", wide[k:k + 8])
            extra = extra[4 + n:]
        if method == 0:
            own_name, own_extra = struct.unpack("<HH", read(header + 26, 4))
            out[name] = header + 30 + own_name + own_extra, packed
        at += 46 + n_name + n_extra + n_note
    return out


def list_records(packages: DataFrame, path_col: str = "path") -> DataFrame:
    """(path, start, size) of every record in the packages, by their indexes."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, inner = open_folder(path)
                with system.open_input_file(inner) as file:
                    members = zip_members(file, file.size())
                    base, (at, size) = members[DATA][0], members[INDEX]
                    file.seek(at)
                    entries = [json.loads(line.partition(b" ")[2]) for line in file.read(size).splitlines()]
                for i in range(0, len(entries), 10_000):
                    part = entries[i:i + 10_000]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([path] * len(part)), pa.array([base + e["offset"] for e in part], pa.int64()), pa.array([e["length"] for e in part], pa.int64())],
                        ["path", "start", "size"])

    return packages.select(path_col).mapInArrow(read, "path string, start bigint, size bigint")


def read_records(records: DataFrame, with_payload: bool = True) -> DataFrame:
    """Fetch the records that `list_records` found, or any choice of them, each by its range."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = file = None
        names = [f.split()[0] for f in RECORD_TYPE.split(", ")]
        for batch in batches:
            found, held = [], 0
            for where, start, size in zip(*(c.to_pylist() for c in batch.columns)):
                if where != path:
                    system, inner = open_folder(where)
                    path, file = where, system.open_input_file(inner)
                file.seek(start)
                found.append(parse_record(zlib.decompress(file.read(size), wbits=31)))
                held += len(found[-1]["payload"] or b"")
                if not with_payload:
                    found[-1]["payload"] = None
                if held > 16 << 20:
                    yield batch_of(found, names)
                    found, held = [], 0
            yield batch_of(found, names)

    def batch_of(found: list[dict], names: list[str]) -> pa.RecordBatch:
        kinds = [pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string() for n in names]
        return pa.RecordBatch.from_arrays([pa.array([r[n] for r in found], k) for n, k in zip(names, kinds)], names)

    order = ["path", "start"]
    return records.select(*order, "size").repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(read, RECORD_TYPE)
