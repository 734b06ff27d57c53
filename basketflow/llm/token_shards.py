"""Token ids of a corpus in compressed shards with random access.

Documents are put in ascending order of their id, encoded, ended with an end id
and written as shards. A shard stores its tokens as a wavelet matrix: one plane
of bits for each binary digit of an id, and with each plane how many bits are
set before every block. From these a reader gets any token, counts an id in
any range and finds its n-th occurrence, without decoding the shard.

File format: the magic ``WMTS``, the length of a JSON header as an unsigned
32-bit little-endian integer, the header, then the sections it lists by name,
offset and length, each compressed with zstd: ``docs`` (id and number of
tokens as signed 64-bit integers, the smallest value for a missing id),
``plane0``.. (highest digit first) and ``ranks``.

Defined results: a null or empty text has only its end id; null ids come
first; repeated rows are written as often as they come.
"""

from __future__ import annotations

import json
import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketflow.llm.storage import saved
from basketflow.session import run_folder
from basketflow.sources.tables import read_table

END_ID = 2
SHARD_TOKENS = 4_000_000
PARTITION_BYTES = 64 << 20
# Characters of text that a task encodes at a time.
ENCODED_CHARS = 32 << 20
BLOCK = 512
MAGIC = b"WMTS"
NO_ID = -(1 << 63)


def write_shard(tokens: np.ndarray, docs: np.ndarray, bits: int) -> bytes:
    """The shard file of ``tokens``; ``docs`` has a row (id, number of tokens) for each document."""
    sections, zeros, ranks, values = [("docs", docs.astype("<i8").tobytes())], [], [], tokens
    for level in range(bits):
        plane = (values >> (bits - 1 - level)) & 1 == 1
        packed = np.packbits(plane)
        sections.append((f"plane{level}", packed.tobytes()))
        whole = np.zeros(-(-len(packed) // (BLOCK // 8)) * (BLOCK // 8), np.uint8)
        whole[: len(packed)] = packed
        ranks.append(np.cumsum(np.bitwise_count(whole).reshape(-1, BLOCK // 8).sum(axis=1, dtype=np.uint32), dtype=np.uint32))
        zeros.append(int(len(values) - np.count_nonzero(plane)))
        values = np.concatenate([values[~plane], values[plane]])
    sections.append(("ranks", np.array(ranks, dtype="<u4").tobytes()))
    press, index, body, at = zstandard.ZstdCompressor(level=1), {}, [], 0
    for name, data in sections:
        body.append(press.compress(data))
        index[name] = at, len(body[-1])
        at += len(body[-1])
    header = json.dumps({"tokens": len(tokens), "documents": len(docs), "bits": bits, "zeros": zeros, "sections": index}).encode()
    return b"".join([MAGIC, struct.pack("<I", len(header)), header, *body])


class TokenShard:
    """Reader of one shard file."""

    def __init__(self, data: bytes):
        if data[:4] != MAGIC:
            raise ValueError("not a token shard")
        size = struct.unpack("<I", data[4:8])[0]
        self.header = json.loads(data[8 : 8 + size])
        self._data, self._body = data, 8 + size
        self.bits, self.zeros, self.length = self.header["bits"], self.header["zeros"], self.header["tokens"]
        self.docs = np.frombuffer(self._section("docs"), "<i8").reshape(-1, 2)
        self._planes = [np.frombuffer(self._section(f"plane{i}"), np.uint8) for i in range(self.bits)]
        self._ranks = np.frombuffer(self._section("ranks"), "<u4").reshape(self.bits, -1)

    def _section(self, name: str) -> bytes:
        at, size = self.header["sections"][name]
        return zstandard.ZstdDecompressor().decompress(self._data[self._body + at : self._body + at + size])

    def _ones(self, level: int, end: int) -> int:
        """Set bits before position ``end`` of a plane."""
        block, rest = divmod(end, BLOCK)
        before = int(self._ranks[level][block - 1]) if block else 0
        start = block * (BLOCK // 8)
        part = self._planes[level][start : start + (rest + 7) // 8]
        return before + int(np.count_nonzero(np.unpackbits(part)[:rest]))

    def token(self, position: int) -> int:
        """The id at ``position``."""
        value = 0
        for level in range(self.bits):
            bit = int(self._planes[level][position >> 3]) >> (7 - (position & 7)) & 1
            ones = self._ones(level, position)
            position = self.zeros[level] + ones if bit else position - ones
            value = value << 1 | bit
        return value

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` from ``start`` to ``end`` lie below the last plane."""
        for level in range(self.bits):
            a, b = self._ones(level, start), self._ones(level, end)
            if token >> (self.bits - 1 - level) & 1:
                start, end = self.zeros[level] + a, self.zeros[level] + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often ``token`` stands from ``start`` to ``end`` (exclusive)."""
        a, b = self._range(token, start, self.length if end is None else end)
        return b - a

    def _select(self, level: int, bit: int, n: int) -> int:
        """Position of the ``n``-th (from 0) set or unset bit of a plane."""
        ends = self._ranks[level].astype(np.int64)
        if not bit:
            ends = np.arange(1, len(ends) + 1) * BLOCK - ends
        block = int(np.searchsorted(ends, n, side="right"))
        part = np.unpackbits(self._planes[level][block * (BLOCK // 8) : (block + 1) * (BLOCK // 8)])
        return block * BLOCK + int(np.flatnonzero(part == bit)[n - (int(ends[block - 1]) if block else 0)])

    def occurrence(self, token: int, n: int) -> int | None:
        """Position of the ``n``-th occurrence of ``token``, from 0; None if there are fewer."""
        start, end = self._range(token, 0, self.length)
        if n >= end - start:
            return None
        at = start + n
        for level in reversed(range(self.bits)):
            bit = token >> (self.bits - 1 - level) & 1
            at = self._select(level, bit, at - self.zeros[level] * bit)
        return at

    def tokens(self) -> np.ndarray:
        """All ids, by undoing the order of the planes from the last to the first."""
        values = np.zeros(self.length, np.uint32)
        for level in reversed(range(self.bits)):
            plane = np.unpackbits(self._planes[level], count=self.length).view(bool)
            above = np.empty_like(values)
            above[~plane] = values[: self.zeros[level]]
            above[plane] = values[self.zeros[level] :] | np.uint32(1 << (self.bits - 1 - level))
            values = above
        return values


def _bytes_in(*ranges: tuple[int, int]) -> np.ndarray:
    """Which of the 256 byte values lie in one of ``ranges`` (both ends included)."""
    values = np.arange(256)
    return np.logical_or.reduce([(values >= low) & (values <= high) for low, high in ranges])


class PieceEncoder:
    """Encodes many texts with a byte-level BPE tokenizer, each distinct piece of text once.

    Such a tokenizer never joins characters across two kinds of places: before
    a space that a visible character follows, and between an ASCII letter and
    an ASCII character that is none. Texts are cut there, and a text's ids are
    those of its pieces. Added tokens such as ``<|endoftext|>`` are pieces of
    their own wherever they stand, and the text around them is encoded as if
    it were texts of its own.
    """

    LETTER = _bytes_in((65, 90), (97, 122))
    NO_LETTER = _bytes_in((0, 127)) & ~LETTER
    # First bytes of characters that are surely visible: Unicode's spaces start
    # with 0xC2 or 0xE1 to 0xE3.
    VISIBLE = _bytes_in((33, 126), (0xC3, 0xE0), (0xE4, 0xF4))

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.added = sorted((t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.find_added = re.compile(b"|".join(map(re.escape, self.added))).finditer
        # A byte-level vocabulary writes each byte as one character.
        size = self.tokenizer.get_vocab_size()
        self.bytes = np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(size)])
        self.bits = max(1, (size - 1).bit_length())

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype=np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all pieces, and where in them each piece starts and how many it has."""
        spaced = np.array([p[0] == 32 and len(p) > 1 and self.VISIBLE[p[1]] for p in pieces], dtype=bool)
        first, count = np.zeros(len(pieces), np.int32), np.zeros(len(pieces), np.int32)
        ids, at = [], 0
        # Pieces that start with a space and a visible character stay apart when joined.
        joined = np.flatnonzero(spaced)
        for i in range(0, len(joined), 1000):
            own = joined[i : i + 1000]
            part = [pieces[k] for k in own.tolist()]
            ids += self._encode([b"".join(part).decode()])
            ends = np.searchsorted(np.cumsum(self.bytes[ids[-1]]), np.cumsum([len(p) for p in part])) + 1
            count[own] = np.diff(ends, prepend=0)
            first[own] = at + ends - count[own]
            at += len(ids[-1])
        single = np.flatnonzero(~spaced)
        for i in range(0, len(single), 1000):
            own = single[i : i + 1000]
            found = self._encode([pieces[k].decode() for k in own.tolist()])
            count[own] = [len(f) for f in found]
            first[own] = at + np.cumsum(count[own]) - count[own]
            ids += found
            at += int(count[own].sum())
        return np.concatenate(ids), first, count

    def __call__(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one text after the other, and how many each text has."""
        raw = [(t or "").encode() for t in texts]
        sizes = np.array([len(r) for r in raw], dtype=np.int64)
        data = np.frombuffer(b"".join(raw), np.uint8)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(raw), np.int64)
        ends = np.cumsum(sizes)
        starts = ends - sizes
        added = [
            (start + m.start(), start + m.end())
            for start, r in zip(starts.tolist(), raw) if any(t in r for t in self.added) for m in self.find_added(r)
        ]
        # Where a text, an added token or the text after one starts.
        edges = np.concatenate([starts[sizes > 0], np.array(added, dtype=np.int64).ravel()])
        edges = edges[edges < len(data)]
        cut = data == 32
        cut[:-1] &= self.VISIBLE[data[1:]]
        cut[edges - 1] = False
        cut[1:] |= self.LETTER[data[:-1]] & self.NO_LETTER[data[1:]]
        for start, end in added:
            cut[start:end] = False
        cut[edges] = True
        places = np.append(np.flatnonzero(cut), len(data))
        pieces = pa.Array.from_buffers(
            pa.binary(), len(places) - 1, [None, pa.py_buffer(places.astype(np.int32)), pa.py_buffer(data)]
        ).dictionary_encode()
        number = pieces.indices.to_numpy()
        ids, first, count = self._pieces(pieces.dictionary.to_pylist())
        count = count[number]
        before = np.concatenate([[0], np.cumsum(count)])
        source = np.repeat(first[number] - before[:-1].astype(np.int32), count)
        source += np.arange(len(source), dtype=np.int32)
        return ids[source], np.diff(before[np.searchsorted(places, np.append(starts, len(data)))])


def write_token_shards(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Encode ``docs`` into shard files under ``folder``, in ascending order of ``doc_id``.

    Returns the list of shards: ``path``, ``part`` and ``number`` (their
    order) and ``tokens``. A task that is run again writes files of its own;
    only those that the list names belong to the corpus.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def encoded(parts: Iterator[pd.DataFrame], encode: PieceEncoder) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Tokens with end ids, and rows (id, number of tokens), for some megabytes of text at a time."""
        ids, texts, held = [], [], 0
        for part in parts:
            for doc_id, text in zip(part["id"].tolist(), part["text"].tolist()):
                ids.append(doc_id)
                texts.append(text)
                held += len(text or "")
                if held >= ENCODED_CHARS:
                    yield finished(ids, *encode(texts))
                    ids, texts, held = [], [], 0
        if ids:
            yield finished(ids, *encode(texts))

    def finished(ids: list[int], tokens: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.insert(tokens, np.cumsum(counts), end_id), np.column_stack([ids, counts + 1])

    def write(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, part = PieceEncoder(tokenizer), TaskContext.get().partitionId()
        files, root = pyarrow.fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        tokens, rows, held, number = [], [], 0, 0

        def flush() -> pd.DataFrame:
            name = f"{part:06d}-{number:04d}-{uuid.uuid4().hex[:8]}.tokens"
            values = np.concatenate(tokens)
            with files.open_output_stream(f"{root}/{name}") as out:
                out.write(write_shard(values.astype(np.uint16) if encode.bits <= 16 else values, np.concatenate(rows), encode.bits))
            return pd.DataFrame({"name": [name], "part": [part], "number": [number], "tokens": [len(values)]})

        for ids, docs in encoded(parts, encode):
            while len(docs):
                # As many documents as it takes to fill the open shard.
                ends = np.cumsum(docs[:, 1])
                n = min(len(docs), int(np.searchsorted(ends, shard_tokens - held)) + 1)
                size = int(ends[n - 1])
                tokens.append(ids[:size])
                rows.append(docs[:n])
                ids, docs, held = ids[size:], docs[n:], held + size
                if held >= shard_tokens:
                    yield flush()
                    tokens, rows, held, number = [], [], 0, number + 1
        if rows:
            yield flush()

    ordered = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), "text",
        # Keeps many rows of one id divisible between partitions.
        F.monotonically_increasing_id().alias("row"),
    ).repartitionByRange(1 + size // PARTITION_BYTES, "id", "row").sortWithinPartitions("id", "row")
    return saved(ordered.select("id", "text").mapInPandas(write, "name string, part int, number int, tokens long"), "shard-list")


def read_token_shards(shards: DataFrame, folder: str) -> DataFrame:
    """One row for each document: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``, read from the files."""
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each file of some million tokens.
    placed = shards.withColumn("first", F.coalesce(F.sum("tokens").over(before), F.lit(0)))

    def read(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for first, content in zip(part["first"], part["content"]):
                shard = TokenShard(content)
                ends = np.cumsum(shard.docs[:, 1])
                data = memoryview(shard.tokens().astype("<u4").tobytes())
                starts = ends - shard.docs[:, 1]
                yield pd.DataFrame({
                    "id": shard.docs[:, 0], "start": first + starts, "n_tokens": shard.docs[:, 1],
                    "ids_crc32": [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist())],
                })

    files = shards.sparkSession.read.format("binaryFile").option("pathGlobFilter", "*.tokens").load(folder)
    return (
        files.select(F.element_at(F.split("path", "/"), -1).alias("name"), "content")
        .join(F.broadcast(placed.select("name", "first")), "name")
        .select("first", "content")
        .mapInPandas(read, "id long, start long, n_tokens long, ids_crc32 long")
        .select(F.nullif("id", F.lit(NO_ID)).alias("doc_id"), "start", "n_tokens", "ids_crc32")
    )


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token shards, read them back and list where each document lies.

    ``tokenizer`` is the file of a byte-level BPE tokenizer; without it,
    ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    out = run_folder(spark, "token-shards")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    shards = write_token_shards(docs, out, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_shards(shards, out)
