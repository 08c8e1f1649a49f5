"""WARC records in seekable Zstandard bundles.

Records are grouped into independent compressed frames; a footer seek table at the end
of each bundle gives every frame's size, as in the Zstandard seekable format. An index
maps each record to its bundle, frame and place in the frame, so one record is read by
decompressing one frame. Pages whose content was stored before become revisit records
that refer to the stored response.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FRAME_BYTES = 1 << 20
REVISIT_BYTES = 1000
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
INDEX = "page_id long, bundle string, frame_at long, frame_size long, record_at long, record_size long"
RECORD = "page_id long, record_type string, refers_to long, payload binary"
_FIELDS = {"page_id": pa.int64(), "bundle": pa.string()} | dict.fromkeys(("frame_at", "frame_size", "record_at", "record_size"), pa.int64())


def with_revisits(pages: DataFrame, min_bytes: int = REVISIT_BYTES) -> DataFrame:
    """``page_id, url, html, digest, refers_to``: html null as empty, its SHA-1 in hex, and for
    a copy of at least ``min_bytes`` bytes the largest page_id with the same html, else null."""
    own = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    large = own.filter(F.octet_length("html") >= min_bytes)
    copied = large.groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).filter("n > 1")
    refers_to = F.when((F.octet_length("html") >= min_bytes) & (F.col("kept") != F.col("page_id")), F.col("kept"))
    joined = own.join(copied, "digest", "left")
    return joined.select("page_id", "url", "html", "digest", refers_to.alias("refers_to"))


def _record(page_id: int, url: str | None, html: str, digest: str, refers_to: int | None) -> bytes:
    payload = b"" if refers_to is not None else html.encode()
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Payload-Digest: sha1:{digest}",
    ]
    if url is not None:
        lines.insert(2, "WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        lines.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
    lines.append(f"Content-Length: {len(payload)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Page id, type, page referred to and payload of one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    page = lambda value: None if value is None else int(value.removeprefix("<urn:page:").removesuffix(">"))
    return {
        "page_id": page(fields["WARC-Record-ID"]),
        "record_type": fields["WARC-Type"],
        "refers_to": page(fields.get("WARC-Refers-To")),
        "payload": rest[: int(fields["Content-Length"])],
    }


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The footer for frames of (compressed, uncompressed) sizes: a frame that plain decompressors skip."""
    entries = b"".join(struct.pack("<II", *sizes) for sizes in frames)
    footer = struct.pack("<IBI", len(frames), 0, _SEEKABLE)
    return struct.pack("<II", _SKIPPABLE, len(entries) + len(footer)) + entries + footer


def read_seek_table(bundle: bytes) -> list[tuple[int, int]]:
    """Sizes of all frames, read from the end of a bundle."""
    count, _, magic = struct.unpack("<IBI", bundle[-9:])
    if magic != _SEEKABLE:
        raise ValueError("no seek table at the end")
    return list(struct.iter_unpack("<II", bundle[-9 - 8 * count : -9]))


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a URI or a plain path."""
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else "file://" + folder)


def _writer(folder: str, frame_bytes: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = open_folder(folder)
        name, rows, frames = f"{uuid.uuid4().hex}.warc.zst", [], []
        compressor, buffer, waiting, at, out = zstandard.ZstdCompressor(level=3), bytearray(), [], 0, None

        def flush() -> None:
            nonlocal at, out, buffer
            if not waiting:
                return
            out = out or system.open_output_stream(f"{base}/{name}", compression=None)
            frame = compressor.compress(bytes(buffer))
            out.write(frame)
            frames.append((len(frame), len(buffer)))
            rows.extend((page_id, name, at, len(frame), start, size) for page_id, start, size in waiting)
            at, buffer = at + len(frame), bytearray()
            waiting.clear()

        def indexed() -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True)) if rows else [()] * len(_FIELDS)
            rows.clear()
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, _FIELDS.values(), strict=True)], list(_FIELDS))

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                record = _record(*row)
                waiting.append((row[0], len(buffer), len(record)))
                buffer += record
                if len(buffer) >= frame_bytes:
                    flush()
            yield indexed()
        flush()
        if out:
            out.write(seek_table(frames))
            out.close()
        yield indexed()

    return write


def write_bundles(pages: DataFrame, folder: str, frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """Write one record per row of ``page_id, url, html`` and return the stored index.

    Bundles and the index lie under ``folder``, which all executors must share. Each task
    attempt writes a bundle of its own; the index names only those of attempts that
    succeeded, so a lost executor leaves at most an unused file.
    """
    bundles, index = f"{folder}/bundles", f"{folder}/index"
    system, base = open_folder(bundles)
    system.create_dir(base, recursive=True)
    rows = with_revisits(pages).select("page_id", "url", "html", "digest", "refers_to")
    rows.mapInArrow(_writer(bundles, frame_bytes), INDEX).write.parquet(index)
    return pages.sparkSession.read.schema(INDEX).parquet(index)


def _reader(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = open_folder(folder)
        inflate = zstandard.ZstdDecompressor()
        for batch in batches:
            for row in batch.to_pylist():
                with system.open_input_file(f"{base}/{row['bundle']}") as file:
                    frame = inflate.decompress(file.read_at(row["frame_size"], row["frame_at"]))
                found = [parse_record(frame[a : a + n]) for a, n in zip(row["starts"], row["sizes"], strict=True)]
                schema = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
                yield pa.RecordBatch.from_pylist(found, schema=schema)

    return read


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """``page_id, record_type, refers_to, payload`` of the indexed records, each frame read once.

    Pass the whole index to read everything, or some of its rows to fetch those records.
    A revisit has no payload of its own.
    """
    place = F.struct("record_at", "record_size")
    frames = index.groupBy("bundle", "frame_at", "frame_size").agg(F.sort_array(F.collect_list(place)).alias("places"))
    wanted = frames.select(
        "bundle", "frame_at", "frame_size", F.col("places.record_at").alias("starts"), F.col("places.record_size").alias("sizes")
    )
    return wanted.mapInArrow(_reader(f"{folder}/bundles"), RECORD)
