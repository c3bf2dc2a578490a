"""Web archives (WARC) with a two-level capture index.

Tasks write one compressed archive each, a record per page, every record a
gzip member of its own so that it can be read alone.  A page whose payload an
earlier page already has becomes a revisit record that refers to it.

The index sorts captures by their URL with the host reversed, so that pages of
one site lie together, in compressed blocks of a thousand lines.  A sparse
directory holds the first key of each block.  A lookup searches the directory,
reads one block, and then reads just the record's bytes from its archive.
"""

from __future__ import annotations

import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapgraph.sources.storage import arrow_filesystem, materialize

#: Smaller payloads are stored again; a revisit record would save nothing.
LEAST_REVISIT_BYTES = 100
BLOCK_LINES = 1000
GZIP = 31  # zlib's window setting for the gzip format
PAGE = "urn:x-page:"


def url_key(url: str | None) -> str:
    """The URL with its host reversed: http://www.example.com/a -> com,example,www)/a."""
    url = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    try:
        parts = urlsplit(url)
        host, port = parts.hostname or "", parts.port
    except ValueError:  # a port or an address that is none
        return url
    where = ",".join(reversed(host.split("."))) + (f":{port}" if port else "")
    return f"{where}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def _record(row, date: str) -> bytes:
    """One record; a revisit keeps the response's header and leaves out the payload."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(row.payload)}\r\n\r\n".encode()
    revisit = not pd.isna(row.refers_to)
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{PAGE}{'' if pd.isna(row.page_id) else row.page_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{row.digest}",
    }
    if row.url is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row.url)
    if revisit:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<{PAGE}{row.refers_to}>"
    else:
        block += row.payload
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """Fields and payload of one uncompressed record, as ``read_captures`` returns them."""

    def fields(head: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])

    head, _, rest = data.partition(b"\r\n\r\n")
    warc = fields(head)
    http, _, payload = rest[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
    page, refers_to = (warc.get(name, "").strip("<>").removeprefix(PAGE) for name in ("WARC-Record-ID", "WARC-Refers-To"))
    return {
        "page_id": page or None,
        "url": warc.get("WARC-Target-URI"),
        "record_type": warc["WARC-Type"],
        "refers_to": refers_to or None,
        "payload_bytes": int(fields(http)["Content-Length"]),
        "payload_digest": warc["WARC-Payload-Digest"].removeprefix("sha256:"),
        "payload": payload if warc["WARC-Type"] == "response" else None,
    }


def write_archives(pages: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) into archives in ``folder``.

    Returns the captures: key, archive, offset, length.  Of pages with equal
    payloads of at least 100 bytes, that with the smallest page_id is a
    response and the others revisit it; rows that repeat this smallest id are
    all responses, as are rows without an id.  A null html is an empty payload.
    """
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    shared = (
        rows.where((F.octet_length("payload") >= LEAST_REVISIT_BYTES) & F.col("page_id").isNotNull())
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
        .where(F.col("first") < F.col("last"))
        .select("digest", "first")
    )
    shared = materialize(shared, f"{folder}/shared-payloads")
    refers_to = F.when(F.col("page_id") > F.col("first"), F.col("first"))
    # Ids go to Python as text: pandas would turn a column of numbers and nulls into floats.
    page, first = F.col("page_id").cast("string").alias("page_id"), refers_to.cast("string").alias("refers_to")
    records = rows.join(shared, "digest", "left").select(page, "url", "payload", "digest", first)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A new name for every attempt: only the attempt that succeeds gets its captures into the index.
        files, base = arrow_filesystem(folder)
        name, stream, at = f"pages-{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            stream = stream or files.open_output_stream(f"{base}/{name}", compression=None)
            captures = []
            for row in batch.itertuples(index=False):
                packer = zlib.compressobj(wbits=GZIP)
                data = packer.compress(_record(row, date)) + packer.flush()
                stream.write(data)
                page = "-" if pd.isna(row.page_id) else row.page_id
                captures.append((f"{url_key(row.url)} {page}", name, at, len(data)))
                at += len(data)
            yield pd.DataFrame(captures, columns=["key", "archive", "offset", "length"])
        if stream:
            stream.close()

    captures = records.mapInPandas(write, "key string, archive string, offset long, length long")
    return materialize(captures, f"{folder}/captures")


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Sort ``captures`` into blocks; returns one row per index part: its first key and its name.

    Each part is a file of blocks and a file with the directory of its blocks.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, base = arrow_filesystem(folder)
        part, at, directory, waiting = f"index-{uuid.uuid4().hex}", 0, [], []
        stream = None

        def put(lines: list[str]) -> None:
            nonlocal at
            data = zlib.compress("\n".join(lines).encode())
            stream.write(data)
            directory.append(f"{lines[0].split(chr(9))[0]}\t{at}\t{len(data)}")
            at += len(data)

        for batch in batches:
            stream = stream or files.open_output_stream(f"{base}/{part}.blocks", compression=None)
            waiting += ["\t".join(map(str, row)) for row in batch.itertuples(index=False)]
            full = len(waiting) - len(waiting) % BLOCK_LINES
            for i in range(0, full, BLOCK_LINES):
                put(waiting[i : i + BLOCK_LINES])
            del waiting[:full]
        if waiting:
            put(waiting)
        if directory:
            stream.close()
            with files.open_output_stream(f"{base}/{part}.directory", compression=None) as out:
                out.write("\n".join(directory).encode())
            yield pd.DataFrame({"first": [directory[0].split("\t")[0]], "part": [part]})

    lines = captures.select("key", "archive", "offset", "length").orderBy("key")
    return materialize(lines.mapInPandas(write, "first string, part string"), f"{folder}/parts")


def find_captures(keys: DataFrame, parts: DataFrame, folder: str) -> DataFrame:
    """Archive, offset and length of all captures of each distinct ``key``."""
    # One row per sorted partition, however many captures there are.
    ranges = sorted((r["first"], r["part"]) for r in parts.collect())
    firsts = [first for first, _ in ranges]

    @F.pandas_udf("int")
    def part_of(wanted: pd.Series) -> pd.Series:
        return pd.Series([max(0, bisect_right(firsts, key) - 1) for key in wanted], dtype="int32")

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, base = arrow_filesystem(folder)
        part = block = blocks = None
        for batch in batches:
            found = []
            for number, key in zip(batch["part"], batch["key"], strict=True):
                if number != part:
                    part, block = number, None
                    name = f"{base}/{ranges[part][1]}"
                    with files.open_input_stream(f"{name}.directory", compression=None) as stream:
                        directory = [line.split("\t") for line in stream.read().decode().split("\n")]
                    starts = [line[0] for line in directory]
                    blocks = files.open_input_file(f"{name}.blocks")
                at = max(0, bisect_left(starts, key) - 1)
                while at < len(starts) and starts[at] <= key:
                    if at != block:
                        block = at
                        blocks.seek(int(directory[at][1]))
                        text = zlib.decompress(blocks.read(int(directory[at][2]))).decode()
                        lines = [line.split("\t") for line in text.split("\n")]
                        in_block = [line[0] for line in lines]
                    found += lines[bisect_left(in_block, key) : bisect_right(in_block, key)]
                    at += 1
            result = pd.DataFrame(found, columns=["key", "archive", "offset", "length"])
            yield result.astype({"offset": "int64", "length": "int64"})

    wanted = keys.select("key").distinct().withColumn("part", part_of("key"))
    placed = wanted.repartitionByRange("part", "key").sortWithinPartitions("part", "key")
    return placed.mapInPandas(find, "key string, archive string, offset long, length long")


def read_captures(captures: DataFrame, folder: str) -> DataFrame:
    """The records at the captures' places: page_id, url, type, refers_to, size, digest and payload.

    A revisit has no payload of its own; its size and digest are those of the
    payload it stands for.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, base = arrow_filesystem(folder)
        name = archive = None
        for batch in batches:
            for i in range(0, len(batch), 500):
                records = []
                for row in batch.iloc[i : i + 500].itertuples(index=False):
                    if row.archive != name:
                        name, archive = row.archive, files.open_input_file(f"{base}/{row.archive}")
                    archive.seek(row.offset)
                    records.append(parse_record(zlib.decompress(archive.read(row.length), GZIP)))
                yield pd.DataFrame(records)

    in_order = captures.repartitionByRange("archive", "offset").sortWithinPartitions("archive", "offset")
    found = in_order.mapInPandas(
        read,
        "page_id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary",
    )
    return found.withColumns({name: F.col(name).cast("long") for name in ("page_id", "refers_to")})


def page_keys(pages: DataFrame) -> DataFrame:
    """The index key of each row of ``pages`` (page_id, url)."""

    @F.pandas_udf("string")
    def keys(urls: pd.Series) -> pd.Series:
        return urls.map(url_key)

    page = F.coalesce(F.col("page_id").cast("long").cast("string"), F.lit("-"))
    return pages.select(F.concat_ws(" ", keys(F.coalesce("url", F.lit(""))), page).alias("key"))
