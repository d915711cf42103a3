"""Writes web pages to dictionary-compressed WARC archives and reads them back.

Every archive starts with a skippable frame that holds a Zstandard dictionary,
built from the archive's own first records, and then has one frame a record.
So records stay small although each can be read alone, by its offset.

A page whose payload another page already has is stored as a short revisit
record that names the other one.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.shared import partitions_for
from paylens.workspace import shared_root, written

#: Magic number of the skippable frame for dictionaries in .warc.zst files.
DICTIONARY_FRAME = 0x184D2A5D

INDEX = "page_id long, archive string, offset long, length long"
RECORD = (
    "page_id long, record_type string, refers_to long, url string, "
    "payload_digest string, payload_bytes long, payload binary"
)


def revisits(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """Adds ``payload_digest``, ``record_type`` and ``refers_to``.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    smallest id is the response; the others revisit it. All others are
    responses. Only digests and ids are shuffled to find that out.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.drop("payload_digest", "record_type", "refers_to")
    digests = written(
        pages.select("page_id", F.sha2(payload, 256).alias("payload_digest"), F.octet_length(payload).alias("bytes")),
        "payload-digests",
    )
    firsts = (
        digests.where(F.col("bytes") >= least_bytes).groupBy("payload_digest")
        .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("times")).where("times > 1")
    )
    repeats = (
        digests.join(firsts, "payload_digest").where("page_id > first_id")
        .select(F.col("page_id").alias("__id"), F.col("first_id").alias("refers_to")).distinct()
    )
    return (
        pages.join(repeats, pages["page_id"] == repeats["__id"], "left").drop("__id")
        .withColumn("payload_digest", F.sha2(payload, 256))
        .withColumn("record_type", F.when(F.col("refers_to").isNull(), "response").otherwise("revisit"))
    )


def _record(page: dict) -> bytes:
    """One WARC record: named fields, an empty line, the payload, two empty lines."""
    payload = (page["html"] or "").encode()
    body = b"" if page["record_type"] == "revisit" else payload
    fields = [
        ("WARC-Type", page["record_type"]),
        ("WARC-Record-ID", f"<urn:page:{'' if page['page_id'] is None else page['page_id']}>"),
        ("WARC-Target-URI", "".join((page["url"] or "").splitlines())),
        ("WARC-Date", "1970-01-01T00:00:00Z"),
        ("WARC-Payload-Digest", f"sha256:{page['payload_digest']}"),
        ("X-Payload-Length", str(len(payload))),
    ]
    if page["refers_to"] is not None:
        fields.append(("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
        fields.append(("WARC-Refers-To", f"<urn:page:{page['refers_to']}>"))
    fields.append(("Content-Length", str(len(body))))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode() + body + b"\r\n\r\n"


def _parsed(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    number = lambda urn: int(urn[10:-1]) if urn and urn != "<urn:page:>" else None
    payload = rest[: int(fields["Content-Length"])]
    said = (fields["WARC-Payload-Digest"], fields["X-Payload-Length"])
    if fields["WARC-Type"] == "response" and said != (f"sha256:{hashlib.sha256(payload).hexdigest()}", str(len(payload))):
        raise ValueError(f"The payload of {fields['WARC-Record-ID']} is damaged.")
    return {
        "page_id": number(fields["WARC-Record-ID"]),
        "record_type": fields["WARC-Type"],
        "refers_to": number(fields.get("WARC-Refers-To")),
        "url": fields["WARC-Target-URI"],
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        "payload_bytes": int(fields["X-Payload-Length"]),
        "payload": payload,
    }


def _dictionary(records: list[bytes], size: int) -> bytes:
    """A dictionary of the records, or none where they are too few for one."""
    try:
        return zstandard.train_dictionary(size, records, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    kept = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(level=3, dict_data=kept)


def write_archives(
    pages: DataFrame,
    folder: str,
    archive_bytes: int = 256 << 20,
    sample_bytes: int = 2 << 20,
    dictionary_bytes: int = 64 << 10,
) -> DataFrame:
    """Writes a record for every page; returns where each one lies.

    ``pages`` comes from ``revisits``. Each task writes archives of about
    ``archive_bytes`` before compression and builds their dictionaries from the
    first ``sample_bytes`` of records. The folder can be in any store that
    Arrow reads by its address. A task that runs again writes new files, and
    only the files of finished tasks are in the returned index.
    """

    archive_bytes = max(archive_bytes, sample_bytes)

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pafs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)

        def rows() -> Iterator[tuple[int, bytes]]:
            for batch in batches:
                for k in range(batch.num_rows):
                    page = batch.slice(k, 1).to_pylist()[0]
                    yield page["page_id"], _record(page)

        source, ended = rows(), False
        while not ended:
            sample, size = [], 0
            while size < sample_bytes:
                if (one := next(source, None)) is None:
                    ended = True
                    break
                sample.append(one)
                size += len(one[1])
            if not sample:
                return
            name = f"pages-{uuid.uuid4().hex}.warc.zst"
            dictionary = _dictionary([r for _, r in sample], dictionary_bytes)
            packer = _compressor(dictionary)
            index, written_bytes = [], 0
            with store.open_output_stream(f"{root}/{name}", compression=None) as out:
                out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                at = 8 + len(dictionary)
                pending = iter(sample)
                while (one := next(pending, None) or (None if ended else next(source, None))) is not None:
                    frame = packer.compress(one[1])
                    out.write(frame)
                    index.append((one[0], f"{folder}/{name}", at, len(frame)))
                    at, written_bytes = at + len(frame), written_bytes + len(one[1])
                    if written_bytes >= archive_bytes:
                        break
                else:
                    ended = True
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*index), (pa.int64(), pa.string(), pa.int64(), pa.int64()))],
                ["page_id", "archive", "offset", "length"],
            )

    columns = ["page_id", "url", "html", "payload_digest", "record_type", "refers_to"]
    return written(pages.select(columns).mapInArrow(archive, INDEX), "archive-index")


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of the archives named in column ``archive``.

    Reads each archive from its start, a frame at a time, so memory holds one
    record and the dictionary. A payload that doesn't have the digest and length
    on record is an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (name for batch in batches for name in batch["archive"].to_pylist()):
            store, path = pafs.FileSystem.from_uri(name)
            with store.open_input_stream(path, compression=None) as source:
                magic, size = struct.unpack("<II", source.read(8))
                if magic != DICTIONARY_FRAME:
                    raise ValueError(f"{name} doesn't start with a dictionary frame.")
                kept = source.read(size)
                unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(kept) if kept else None)
                rest, found, found_bytes = b"", [], 0
                while rest or (rest := source.read(1 << 20)):
                    frame, parts = unpacker.decompressobj(), []
                    while not frame.eof:
                        parts.append(frame.decompress(rest))
                        rest = frame.unused_data if frame.eof else source.read(1 << 20)
                        if not frame.eof and not rest:
                            raise ValueError(f"{name} ends within a record.")
                    found.append(_parsed(b"".join(parts)))
                    found_bytes += len(found[-1]["payload"])
                    if found_bytes > 8 << 20:
                        yield pa.RecordBatch.from_pylist(found, schema)
                        found, found_bytes = [], 0
                if found:
                    yield pa.RecordBatch.from_pylist(found, schema)

    schema = pa.schema([
        ("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()),
        ("url", pa.string()), ("payload_digest", pa.string()),
        ("payload_bytes", pa.int64()), ("payload", pa.binary()),
    ])
    names = archives.select("archive").distinct()
    return names.repartition(partitions_for(names)).mapInArrow(read, RECORD)  # with a key, Spark may leave all in one task


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archives pages in the shared folder and returns the records as read back.

    One row a page: page_id, record_type, refers_to, url, digest and length of
    the full payload, and the stored ``payload``, which is empty for revisits.
    NULL html is an empty payload; pages without an id have records too.
    """
    folder = f"{shared_root(pages.sparkSession).rstrip('/')}/archives-{uuid.uuid4().hex}"
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    return read_archives(write_archives(revisits(pages), folder))
