"""Join documents whose word n-gram sets have a Jaccard similarity of a threshold or more.

Documents with equal sets form one node.  A sketch of ``BINS`` sampled tokens
stands for each node.  Chosen paths then find candidates: every node samples a
few of its tokens, by a hash that all nodes share, and goes down one path for
each; paths that still hold many nodes split again on further tokens until they
are small or hold near copies only, and are then compared by brute force.  Each run uses other hashes, and runs repeat
until a pair at the threshold has been together with the target probability.

Candidates that hang together are then compared exactly, set by set, in blocks
of bounded size, so links are exact and a large group of near copies spreads
over many tasks.  No pairs are written: a document gets its class and its
number of links.

Texts are compared in lower case (A-Z) as runs of letters and digits; one
with fewer words than an n-gram is a single n-gram.  Null and wordless texts
link to nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm import text
from eventlens.llm.components import connected_components
from eventlens.llm.storage import keep

GRAM = 5
THRESHOLD = 0.8
RECALL = 0.99

BINS = 128
#: Tokens that a node samples at each split, on average.
PICKS = 5
#: Nodes that are compared by brute force, and splits after which a path is compared in blocks of as many.
SMALL = 1000
DEPTH = 4
#: N-grams in a block of the exact comparison.
BLOCK_GRAMS = 1_000_000


def gram_sets(w: text.Words, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray]:
    """Each document's distinct n-grams as sorted 44-bit hashes, and how many it has."""
    h, n = text.word_hashes(w), w.counts()
    at = np.flatnonzero(text.gram_starts(w.first, gram, len(h)))
    doc, values = [w.doc()[at]], [text.grams(h, gram)[at]]
    for size in range(1, gram):
        few = np.flatnonzero(n == size)
        if len(few):
            doc.append(few)
            values.append(text.grams(h, size)[w.first[few]])
    # Documents of a run are far fewer than 2**20.
    both = np.unique(np.concatenate(doc).astype(np.uint64) << np.uint64(44) | np.concatenate(values) >> np.uint64(20))
    return both & np.uint64((1 << 44) - 1), np.bincount((both >> np.uint64(44)).astype(np.int64), minlength=len(n))


def sketches(sets: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per document, the least token of each bin as 32 bits; 0 is an empty bin."""
    doc, part = np.repeat(np.arange(len(counts)), counts), (sets >> np.uint64(37)).astype(np.int64)
    slot = doc * BINS + part
    first = np.ones(len(slot), bool)
    first[1:] = slot[1:] != slot[:-1]
    out = np.zeros(len(counts) * BINS, np.uint32)
    out[slot[first]] = np.maximum(sets[first].astype(np.uint32), 1)
    return out.reshape(-1, BINS)


def _binary(rows: np.ndarray) -> pa.Array:
    size = rows.shape[1] * rows.itemsize
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(size), len(rows), [None, pa.py_buffer(np.ascontiguousarray(rows))]).cast(pa.binary())


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), BINS)


def choose_paths(path: np.ndarray, sketch: np.ndarray, picks: float = PICKS) -> tuple[np.ndarray, np.ndarray]:
    """The rows that go on from ``path``, once for each token they sample, and where to."""
    token = text.mix(path[:, None] ^ text.mix(sketch.astype(np.uint64) << np.uint64(8) | np.arange(BINS, dtype=np.uint64)))
    there = sketch > 0
    share = np.minimum(1, picks / np.maximum(1, there.sum(1)))
    row, place = np.nonzero(there & (token.astype(np.float64) < share[:, None] * 2.0**64))
    return row, text.mix(token[row, place] + np.uint64(1))


def local_components(group: np.ndarray, brief: np.ndarray, least: float) -> np.ndarray:
    """Row numbers of the components' first rows, linking rows of a (sorted) group whose sketches agree."""
    root = np.arange(len(group))
    for step in range(1, len(group)):
        at = np.flatnonzero(group[step:] == group[:-step])
        if not len(at):
            break
        at = at[root[at] != root[at + step]]
        a, b = brief[at], brief[at + step]
        alike = ((a == b) & (a > 0)).sum(1) >= least * ((a > 0) | (b > 0)).sum(1)
        low, high = root[at[alike]], root[at[alike] + step]
        while (low != high).any():
            np.minimum.at(root, np.maximum(low, high), np.minimum(low, high))
            while (root[root] != root).any():
                root = root[root]
            low, high = root[low], root[high]
    return root


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Sorted rows in tables that part no group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        cuts = np.flatnonzero(np.diff(batch[key].to_numpy())) + 1
        if held and held[-1][key][-1].as_py() != batch[key][0].as_py():
            cuts = np.append(cuts, 0)
        if len(cuts):
            cut = int(cuts.max())
            if held or cut:
                yield pa.Table.from_batches([*held, batch.slice(0, cut)]).combine_chunks()
            held, batch = [], batch.slice(cut)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _in_blocks(rows: DataFrame, group: str, blocks: str, node: str) -> DataFrame:
    """Repeat rows so that any two of a group share a block pair, and name these ``block``."""
    own = F.pmod(F.xxhash64(node, F.lit(1)), F.col(blocks)).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col(blocks).cast("int") - 1), lambda k: F.struct(F.least(k, own).alias("i"), F.greatest(k, own).alias("j")))
    return rows.withColumn("own_block", own).withColumn("pair", F.explode(pairs)).withColumn("block", F.xxhash64(group, "pair")).withColumn("within", F.col("pair.i") == F.col("pair.j")).drop("pair")


def find_candidates(nodes: DataFrame, threshold: float, recall: float) -> DataFrame:
    """Edges (a, b) that connect all nodes (node, sketch, brief) found alike by their sketches."""
    # Four standard errors below the threshold, so that no link is lost to the sketch.
    least = threshold - 4 * math.sqrt(threshold * (1 - threshold) / BINS)
    together = 1 - math.exp(-PICKS * threshold)

    def go_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, len(batch), 4096):
                part = batch.slice(a, 4096)
                row, path = choose_paths(part["path"].to_numpy().view(np.uint64), _matrix(part["sketch"], np.uint32))
                yield pa.RecordBatch.from_arrays([part["node"].take(pa.array(row)), pa.array(path.view(np.int64)), part["size"].take(pa.array(row))], ["node", "path", "from_size"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "block"):
            brief = _matrix(table["brief"].combine_chunks() if isinstance(table["brief"], pa.ChunkedArray) else table["brief"], np.uint8)
            root = local_components(table["block"].to_numpy(), brief, least)
            linked = np.flatnonzero(root != np.arange(len(root)))
            node = table["node"].to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[root[linked]])], ["a", "b"])

    edges, missed, run = None, 1.0, 0
    while missed > 1 - recall:
        run += 1
        rows, depth = nodes.select("node", "sketch", F.lit(run).cast("long").alias("path"), F.lit(None).cast("long").alias("size")), 0
        while rows is not None:
            depth += 1
            paths = keep(rows.mapInArrow(go_on, "node long, path long, from_size long"), "chosen-paths")
            sizes = paths.groupBy("path").agg(F.count("*").alias("size")).filter("size > 1")
            paths = paths.join(sizes, "path")
            # If most nodes took the same way again they are near copies, which no split parts.
            together_still = F.coalesce(2 * F.col("size") > F.col("from_size"), F.lit(False))
            small = F.lit(depth == DEPTH) | (F.col("size") <= SMALL) | together_still
            ready = _in_blocks(paths.filter(small).withColumn("blocks", F.ceil(F.col("size") / SMALL)), "path", "blocks", "node")
            ready = ready.join(nodes.select("node", "brief"), "node").select("block", "node", "brief")
            found = keep(ready.repartition("block").sortWithinPartitions("block").mapInArrow(compare, "a long, b long").distinct(), "alike-sketches")
            edges = found if edges is None else edges.unionByName(found)
            large = paths.filter(~small)
            rows = None if large.isEmpty() else large.join(nodes.select("node", "sketch"), "node").select("node", "sketch", "path", "size")
        missed *= 1 - together**depth
    return edges


def count_links(sets: list[np.ndarray], weight: np.ndarray, side: np.ndarray, within: bool, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Per set, the weight of those alike and the first row of its component.

    Unless ``within``, only pairs from different sides count.
    """
    size = np.array([len(s) for s in sets])
    _, token, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, shared = np.repeat(np.arange(len(sets)), size), times[token] > 1
    column = (np.cumsum(times > 1) - 1)[token[shared]]
    row, common = row[shared], np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for a in range(0, int(column.max(initial=-1)) + 1, 4096):
        part = slice(*np.searchsorted(column, [a, a + 4096]))
        has = np.zeros((len(sets), min(4096, int(column[-1]) + 1 - a)), np.float32)
        has[row[part], column[part] - a] = 1
        common += has @ has.T
    # In whole numbers, so that a similarity of exactly the threshold counts.
    alike = common >= threshold * (size[:, None] + size - common) - 1e-6
    np.fill_diagonal(alike, False)
    if not within:
        alike &= side[:, None] != side
    root = np.arange(len(sets))
    while True:
        least = np.minimum(root, np.where(alike, root, len(sets)).min(1))
        if (least == root).all():
            return alike @ weight, root
        root = least


def join_near_duplicates(documents: DataFrame, gram: int = GRAM, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """One row per document (doc_id, text): doc_id, ``class_id`` and ``n_links``.

    ``class_id`` is the least doc_id among the documents connected by links,
    and ``n_links`` the number of other documents alike, exact copies included.
    """
    keyed = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("document_key"))
    kind = documents.schema["doc_id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in text.runs(batches):
            sets, counts = gram_sets(text.words(run["text"], text.ALPHANUMERIC, lower=True), gram)
            sketch = sketches(sets, counts)
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(text.mix(sets))])
            ends = np.cumsum(counts)
            node = text.mix(total[ends] - total[ends - counts] + counts.astype(np.uint64)).view(np.int64)
            brief = np.where(sketch > 0, sketch % 255 + 1, 0).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [run["doc_id"], run["document_key"], pa.array(node, mask=counts == 0), pa.array(counts), _binary(sketch), _binary(brief)],
                ["doc_id", "document_key", "node", "grams", "sketch", "brief"],
            )

    described = keep(keyed.mapInArrow(describe, f"doc_id {kind}, document_key long, node long, grams long, sketch binary, brief binary"), "gram-sketches")
    nodes = described.filter("node is not null").groupBy("node").agg(F.min("document_key").alias("document_key"), F.count("*").alias("copies"), F.first("grams").alias("grams"), F.first("sketch").alias("sketch"), F.first("brief").alias("brief"))
    nodes = keep(nodes, "gram-set-nodes")

    groups = connected_components(find_candidates(nodes, threshold, recall))
    groups = groups.unionByName(groups.select(F.col("root").alias("node"), "root").distinct()).join(nodes.select("node", "document_key", "copies", "grams"), "node")
    sizes = groups.groupBy("root").agg(F.ceil(F.greatest(F.count("*") / SMALL, F.sum("grams") / BLOCK_GRAMS)).alias("blocks"))
    members = groups.join(sizes, "root")

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in text.runs(batches):
            sets, counts = gram_sets(text.words(run["text"], text.ALPHANUMERIC, lower=True), gram)
            offsets = np.concatenate([[0], np.cumsum(counts) * 4]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([run["document_key"], pa.Array.from_buffers(pa.binary(), len(run), [None, pa.py_buffer(offsets), pa.py_buffer(sets.astype(np.uint32))])], ["document_key", "grams"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "block"):
            block, node = table["block"].to_numpy(), table["node"].to_numpy()
            copies, side, within = (table[c].to_numpy() for c in ("copies", "own_block", "within"))
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(block)) + 1, [len(block)]]).tolist()
            out = []
            for a, b in zip(cuts, cuts[1:]):
                _, one = np.unique(node[a:b], return_index=True)  # repeated rows bring their set again
                rows = a + one
                sets = [np.frombuffer(x, np.uint32) for x in table["grams"].take(pa.array(rows)).to_pylist()]
                links, root = count_links(sets, copies[rows], side[rows], bool(within[a]), threshold)
                some = links > 0
                out.append((node[rows][some], node[rows][root][some], links[some]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], ["a", "b", "links"])

    sets = keyed.select("document_key", "text").mapInArrow(full_sets, "document_key long, grams binary")
    blocks = _in_blocks(members.drop("grams"), "root", "blocks", "node").join(sets, "document_key").select("block", "node", "copies", "own_block", "within", "grams")
    linked = keep(blocks.repartition("block").sortWithinPartitions("block").mapInArrow(verify, "a long, b long, links long"), "exact-links")

    links = linked.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    roots = connected_components(linked.select("a", "b"))
    labelled = (
        described.select("doc_id", "node")
        .join(roots, "node", "left")
        .join(links, "node", "left")
        .join(nodes.select("node", "copies"), "node", "left")
        .select("doc_id", F.coalesce("root", "node").alias("root"), (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"))
    )
    classes = labelled.filter("n_links > 0").groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return labelled.join(classes, "root", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), "n_links")
