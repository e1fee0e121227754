"""Token-id files in patched frame-of-reference blocks.

A file holds the ids of its documents one after the other, in blocks of
``BLOCK`` ids.  Each block stores its least id, the differences to it packed at
a bit width that ``PERCENTILE`` of them fit, and the rest whole in an exception
list.  Little-endian layout:

    blocks      header (least u32, width u8, exceptions u16), packed bits,
                exception places u16, exception differences u32
    block index u64 per block: where it starts
    documents   i64 ids, u8 null flags, i64 numbers of tokens
    footer      u64 tokens, u64 blocks, u64 documents, 8 bytes ``MAGIC``

Documents are in ascending ``doc_id`` order within and across files, nulls
first.  A null or empty text has only the end id.  Repeated documents are
written each.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm import text, tokens
from eventlens.llm.files import new_file, open_file
from eventlens.llm.storage import keep

BLOCK = 1024
PERCENTILE = 90
MAGIC = b"PFORIDS1"
_HEAD = np.dtype([("least", "<u4"), ("width", "u1"), ("exceptions", "<u2")])


def pack_blocks(ids: np.ndarray) -> list[bytes]:
    """Blocks of up to ``BLOCK`` ids; only the last may be shorter."""
    whole = len(ids) // BLOCK * BLOCK
    out: list[bytes] = [b""] * (whole // BLOCK)
    groups = [(np.arange(whole // BLOCK), ids[:whole].reshape(-1, BLOCK))]
    if whole < len(ids):
        out.append(b"")
        groups.append((np.array([len(out) - 1]), ids[None, whole:]))
    for number, block in groups:
        if not len(number):
            continue
        least = block.min(1)
        over = block - least[:, None]
        rank = min(block.shape[1] - 1, block.shape[1] * PERCENTILE // 100)
        typical = np.partition(over, rank, axis=1)[:, rank]
        width = np.ceil(np.log2(typical.astype(np.float64) + 1)).astype(np.int64)
        for bits in np.unique(width).tolist():
            rows = np.flatnonzero(width == bits)
            values = over[rows]
            packed = np.packbits((values[:, :, None] >> np.arange(bits, dtype=np.uint32)).astype(np.uint8) & 1, bitorder="little") if bits else np.zeros(0, np.uint8)
            packed = packed.reshape(len(rows), -1) if block.shape[1] == BLOCK else packed[None]
            far = values >> np.uint32(bits) > 0 if bits < 32 else np.zeros(values.shape, bool)
            for k, row in enumerate(rows.tolist()):
                at = np.flatnonzero(far[k])
                head = np.array([(least[row], bits, len(at))], _HEAD)
                out[number[row]] = b"".join((head.tobytes(), packed[k].tobytes(), at.astype("<u2").tobytes(), values[k][at].astype("<u4").tobytes()))
    return out


def unpack_blocks(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ids of the blocks at ``starts`` of ``data``, which have ``sizes`` ids."""
    raw, out = np.frombuffer(data, np.uint8), np.zeros(int(sizes.sum()), np.uint32)
    heads = raw[starts[:, None] + np.arange(_HEAD.itemsize)].copy().view(_HEAD).ravel()
    place = np.cumsum(sizes) - sizes
    body = starts + _HEAD.itemsize
    length = (sizes * heads["width"] + 7) // 8
    for bits, size in np.unique(np.stack([heads["width"], sizes], 1), axis=0).tolist():
        rows = np.flatnonzero((heads["width"] == bits) & (sizes == size))
        values = np.zeros((len(rows), size), np.uint32)
        if bits:
            packed = raw[body[rows][:, None] + np.arange((size * bits + 7) // 8)]
            flags = np.unpackbits(packed, axis=1, count=size * bits, bitorder="little").reshape(len(rows), size, bits)
            for b in range(bits):
                values |= flags[:, :, b].astype(np.uint32) << np.uint32(b)
        out[place[rows][:, None] + np.arange(size)] = values
    for k in np.flatnonzero(heads["exceptions"]).tolist():
        n, a = int(heads["exceptions"][k]), int(body[k] + length[k])
        at = np.frombuffer(data, "<u2", n, a)
        out[place[k] + at] = np.frombuffer(data, "<u4", n, a + 2 * n)
    return out + np.repeat(heads["least"].astype(np.uint32), sizes)


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode ``documents`` (doc_id, text), append ``end_id`` to each and write them to ``folder``.

    Returns the manifest: path, ``start`` (tokens in all files before it) and
    ``n_tokens`` of every file.  One file is written per shuffle partition.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, starts, names, nulls, lengths, position, total = np.zeros(0, np.uint32), [], [], [], [], 0, 0
        cut = text.runs(batches)
        run = next(cut, None)
        if run is None:
            return
        with new_file(folder, ".pfor") as (path, out):
            while run is not None:
                ids, counts = tokens.encode(run["text"], tokenizer)
                ids = np.insert(ids, np.cumsum(counts), end_id)
                names.append(run["doc_id"].fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
                nulls.append(run["doc_id"].is_null().to_numpy(zero_copy_only=False))
                lengths.append(counts + 1)
                waiting, total = np.concatenate([waiting, ids]), total + len(ids)
                run = next(cut, None)
                ready = len(waiting) if run is None else len(waiting) // BLOCK * BLOCK
                for a in range(0, ready, BLOCK << 9):
                    for block in pack_blocks(waiting[a : min(ready, a + (BLOCK << 9))]):
                        starts.append(position)
                        out.write(block)
                        position += len(block)
                waiting = waiting[ready:]
            out.write(np.array(starts, "<u8").tobytes())
            out.write(np.concatenate(names).astype("<i8").tobytes() + np.concatenate(nulls).astype(np.uint8).tobytes() + np.concatenate(lengths).astype("<i8").tobytes())
            out.write(np.array([total, len(starts), sum(map(len, names))], "<u8").tobytes() + MAGIC)
        first = None if nulls[0][0] else int(names[0][0])
        yield pa.RecordBatch.from_pylist([{"path": path, "first_id": first, "n_tokens": total}], pa.schema([("path", pa.string()), ("first_id", pa.int64()), ("n_tokens", pa.int64())]))

    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange(F.asc("doc_id")).sortWithinPartitions("doc_id")
    written = keep(ordered.mapInArrow(write, "path string, first_id long, n_tokens long"), "token-manifest")
    # One row for each file.
    before = Window.orderBy(F.asc_nulls_first("first_id")).rowsBetween(Window.unboundedPreceding, -1)
    return written.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0).cast("long")).alias("start"), "n_tokens")


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, file):
        self.file, size = file, file.size()
        file.seek(size - 32)
        footer = file.read(32)
        if footer[24:] != MAGIC:
            raise ValueError("not a token file")
        self.n_tokens, blocks, documents = np.frombuffer(footer[:24], "<u8").astype(np.int64).tolist()
        self.data_end = size - 32 - documents * 17 - blocks * 8
        file.seek(self.data_end)
        self.blocks = np.append(np.frombuffer(file.read(blocks * 8), "<u8").astype(np.int64), self.data_end)
        self.doc_ids = np.frombuffer(file.read(documents * 8), "<i8")
        self.nulls = np.frombuffer(file.read(documents), np.uint8).astype(bool)
        self.lengths = np.frombuffer(file.read(documents * 8), "<i8")
        self.starts = np.cumsum(self.lengths) - self.lengths

    def ids(self, begin: int, end: int) -> np.ndarray:
        """The ids at places ``begin`` to ``end``, reading only their blocks."""
        if begin >= end:
            return np.zeros(0, np.uint32)
        a, b = begin // BLOCK, (end - 1) // BLOCK + 1
        self.file.seek(int(self.blocks[a]))
        data = self.file.read(int(self.blocks[b] - self.blocks[a]))
        sizes = np.minimum(BLOCK, self.n_tokens - np.arange(a, b) * BLOCK)
        return unpack_blocks(data, self.blocks[a:b] - self.blocks[a], sizes)[begin - a * BLOCK : end - a * BLOCK]


def read_token_files(manifest: DataFrame, with_ids: bool = True) -> DataFrame:
    """Every document of the files: doc_id, start, n_tokens, ids_crc32 and, if asked for, its ids."""
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64()), ("ids", pa.list_(pa.int32()))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                with open_file(path) as raw:
                    file = TokenFile(raw)
                    part = np.searchsorted(file.starts, np.arange(0, file.n_tokens, 1 << 20))
                    for a, b in zip(part.tolist(), [*part[1:].tolist(), len(file.lengths)]):
                        if a == b:
                            continue
                        begin = int(file.starts[a])
                        ids = file.ids(begin, int(file.starts[b - 1] + file.lengths[b - 1]))
                        cuts = np.append(file.starts[a:b] - begin, len(ids))
                        view = memoryview(ids.astype("<u4")).cast("B")
                        sums = [zlib.crc32(view[4 * x : 4 * y]) for x, y in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array(file.doc_ids[a:b], mask=file.nulls[a:b]),
                                pa.array(file.starts[a:b] + start),
                                pa.array(file.lengths[a:b]),
                                pa.array(sums, pa.int64()),
                                text.lists(ids.view(np.int32), file.lengths[a:b]) if with_ids else pa.nulls(b - a, pa.list_(pa.int32())),
                            ],
                            schema=schema,
                        )

    files = manifest.select("path", "start")
    return files.repartition(max(1, manifest.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long, ids array<int>")
