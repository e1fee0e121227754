"""Pack documents into training sequences of several permitted lengths.

Each document counts its tokens and one end token; longer ones are first cut
into parts of the greatest length.  Documents are dealt out to shards by
document.  Within a shard, parts are placed longest first into the open bin
with the least room that fits.  If none fits, a bin opens at the length that
costs least per token it can still be filled with.  At last each bin shrinks to
the least permitted length that holds its contents.

Every document appears whole: a null or empty text is a part of one end token,
and repeated documents are packed each.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm import text, tokens
from eventlens.llm.storage import keep

LENGTHS = (1024, 2048, 4096, 8192)
#: Parts that one task packs.
SHARD_PARTS = 500_000


def training_cost(length: int) -> float:
    """Relative cost of a sequence: fixed, linear and attention shares."""
    return 32 + length + length * length / 65_536


def best_fit(sizes: Sequence[int], lengths: Sequence[int] = LENGTHS, cost: Callable[[int], float] = training_cost) -> tuple[list[int], list[int], list[int]]:
    """Pack ``sizes``, sorted longest first: each part's bin and place in it, and each bin's length."""
    lengths = sorted(lengths)
    with_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0  # bit r is set if a bin has room for exactly r more
    left, used, bins, places, opened = sum(sizes), [], [], [], []
    for size in sizes:
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            k = with_room[room].pop()
            if not with_room[room]:
                rooms &= ~(1 << room)
        else:
            room = min((n for n in lengths if n >= size), key=lambda n: cost(n) / min(n, left))
            k = len(used)
            used.append(0)
            opened.append(room)
        bins.append(k)
        places.append(used[k])
        used[k] += size
        left -= size
        if room > size:
            with_room[room - size].append(k)
            rooms |= 1 << (room - size)
    return bins, places, [next(n for n in lengths if n >= u) for u in used]


def pack_documents(documents: DataFrame, tokenizer: str, lengths: Sequence[int] = LENGTHS, shard_parts: int = SHARD_PARTS) -> DataFrame:
    """One row per part of a document: where it lies in which training sequence.

    Returns doc_id, part_start (its first token in the document), n_tokens,
    bin, bin_length and bin_start (its first token in the bin).
    """
    longest = max(lengths)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in text.runs(batches):
            yield pa.RecordBatch.from_arrays([run["doc_id"], pa.array(tokens.count(run["text"], tokenizer) + 1)], ["doc_id", "total"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if len(b)]
        if not batches:
            return
        parts = pa.Table.from_batches(batches).combine_chunks()
        size = parts["n_tokens"].to_numpy()
        # Ids of any kind are ordered by their rank.
        order = np.lexsort((parts["part_start"].to_numpy(), pc.rank(parts["doc_id"], tiebreaker="dense").to_numpy(), -size))
        bins, places, filled = best_fit(size[order].tolist(), lengths)
        bins = np.array(bins)
        parts = parts.take(pa.array(order))
        shard = TaskContext.get().partitionId() << 32
        for name, values in (("bin", bins + shard), ("bin_length", np.array(filled)[bins]), ("bin_start", np.array(places))):
            parts = parts.append_column(name, pa.array(values.astype(np.int64)))
        yield from parts.to_batches(50_000)

    kind = documents.schema["doc_id"].dataType.simpleString()
    sized = keep(documents.select("doc_id", "text").mapInArrow(measure, f"doc_id {kind}, total long"), "token-counts")
    parts = sized.select("doc_id", "total", F.explode(F.sequence(F.lit(0).cast("long"), F.col("total") - 1, F.lit(longest).cast("long"))).alias("part_start"))
    parts = parts.select("doc_id", "part_start", F.least(F.lit(longest), F.col("total") - F.col("part_start")).alias("n_tokens"))
    n_parts = sized.agg(F.sum(F.ceil(F.col("total") / longest))).first()[0] or 0
    dealt = parts.repartition(max(1, -(-n_parts // shard_parts)), F.xxhash64("doc_id", "part_start"))
    return dealt.mapInArrow(pack, f"doc_id {kind}, part_start long, n_tokens long, bin long, bin_length long, bin_start long")
