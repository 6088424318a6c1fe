"""Compression of vectors into short codes, with codebooks fitted through cover trees.

A vector is cut into parts, and each part is replaced by the number of the
nearest entry in that part's codebook. Codebooks are fitted by Lloyd's rounds.

The vectors are worked on in blocks, and every block keeps one cover tree per
part: nested nets of points, each about twice as fine as the one above. When
the entry nearest to a node's centre is nearer than any other by more than
twice the node's radius, it is the nearest for the whole subtree. That
subtree's sum then comes from cumulative sums, without a look at its points.
Other nodes are opened, down to single points, which are compared exactly in
whole numbers. Trees are built once and stored; rounds exchange only sums.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.integer_vectors import integer_vectors, matrix, sums_by
from ledgerwatch.llm.tables import written
from ledgerwatch.sources.tables import read_table

PARTS = 4
ENTRIES = 256
ROUNDS = 4
BLOCK_ROWS = 2_048
# Centres in the finest net of a tree; below it come the single points.
NET_POINTS = 128
# Distances are rounded by less than this.
SLACK = 1e-3
# With components below this size, floating-point products and their sums are exact.
EXACT_FLOATS = 1 << 22


def squares(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances between whole-number points and entries."""
    if max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0)) < EXACT_FLOATS:
        points, entries = points.astype(float), entries.astype(float)
    return (points**2).sum(1)[:, None] - 2 * (points @ entries.T) + (entries**2).sum(1)


def _spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers in the ranges from ``starts`` up to ``ends``."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


@dataclass
class CoverTree:
    """Distinct points in an order in which every node's points lie side by side, its centre first."""

    points: np.ndarray
    copies: np.ndarray
    # Of all nodes, level after level: first point and greatest distance from it; and the nodes of each level.
    starts: np.ndarray
    radii: np.ndarray
    sizes: np.ndarray

    def levels(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Starts, ends and radii of the nodes of each level, from the top down to single points."""
        cuts = np.cumsum(self.sizes)[:-1]
        for starts, radii in zip(np.split(self.starts, cuts), np.split(self.radii, cuts), strict=True):
            yield starts, np.append(starts[1:], len(self.points)), radii
        single = np.arange(len(self.points))
        yield single, single + 1, np.zeros(len(single))

    def assign(self, entries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Ranges of points with the nearest entry of each, as (starts, ends, entry, centre's squared distance)."""
        undecided = np.ones(len(self.points), bool)
        for starts, ends, radii in self.levels():
            here = undecided[starts]
            starts, ends, radii = starts[here], ends[here], radii[here]
            if not len(starts):
                return
            apart = squares(self.points[starts], entries)
            best = apart.argmin(1)
            least = apart[np.arange(len(best)), best].copy()
            apart[np.arange(len(best)), best] = np.inf if apart.dtype == float else np.iinfo(np.int64).max
            lead = np.sqrt(apart.min(1).astype(float)) - np.sqrt(least.astype(float))
            sure = (lead > 2 * radii + SLACK) | (ends - starts == 1)
            undecided[_spans(starts[sure], ends[sure])] = False
            yield starts[sure], ends[sure], best[sure], least[sure]


def build_tree(points: np.ndarray, copies: np.ndarray, net_points: int = NET_POINTS) -> tuple[CoverTree, np.ndarray]:
    """The tree over distinct ``points`` and, for each of them, its place in the tree.

    Centres are taken farthest first, so the first few of them are a net at
    every scale. A level ends when the distance has halved.
    """

    def apart(others: np.ndarray) -> np.ndarray:
        return np.sqrt(((points - others) ** 2).sum(1).astype(float))

    centres, gap, owner = [0], apart(points[0]), np.zeros(len(points), np.int64)
    owners, level_gap = [], gap.max()
    while len(centres) < net_points and gap.max() > 0:
        if gap.max() <= level_gap / 2:
            owners.append(owner.copy())
            level_gap = gap.max()
        centres.append(int(gap.argmax()))
        away = apart(points[centres[-1]])
        nearer = away < gap
        owner[nearer], gap[nearer] = len(centres) - 1, away[nearer]
    # From each point's own centre upwards: the centre that owned it one level above.
    paths, centres = [owner], np.array(centres)
    for above in reversed(owners):
        paths.insert(0, above[centres[paths[0]]])
    order = np.lexsort([gap, *reversed(paths)])
    starts, radii = [], []
    for path in paths:
        away, sorted_path = apart(points[centres[path]])[order], path[order]
        starts.append(np.flatnonzero(np.append(True, sorted_path[1:] != sorted_path[:-1])))
        radii.append(np.maximum.reduceat(away, starts[-1]))
    tree = CoverTree(
        points[order], copies[order], np.concatenate(starts), np.concatenate(radii), np.array([len(s) for s in starts])
    )
    return tree, np.argsort(order)


def _trees(vectors: DataFrame, parts: int) -> DataFrame:
    """Blocks of rows as (vec_id, label, trees): two arrays and the packed trees of all parts."""

    def pack(points: np.ndarray) -> bytes:
        arrays, places = {}, []
        for part, column in enumerate(np.split(points, parts, axis=1)):
            distinct, which, copies = np.unique(column, axis=0, return_inverse=True, return_counts=True)
            tree, place = build_tree(distinct, copies)
            places.append(place[which.ravel()])
            arrays |= {f"{part}_{name}": a for name, a in asdict(tree).items()}
        file = io.BytesIO()
        np.savez_compressed(file, places=np.stack(places), **arrays)
        return file.getvalue()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                block = batch.slice(start, BLOCK_ROWS)
                ends = pa.array([0, block.num_rows], pa.int32())
                ids, labels = (pa.ListArray.from_arrays(ends, pa.concat_arrays([block[c]])) for c in ("vec_id", "label"))
                packed = pa.array([pack(matrix(block["embedding"]).astype(np.int64))])
                yield pa.RecordBatch.from_arrays([ids, labels, packed], names=["vec_id", "label", "trees"])

    label = vectors.schema["label"].dataType.simpleString()
    return vectors.select("vec_id", "label", "embedding").mapInArrow(
        build, f"vec_id array<long>, label array<{label}>, trees binary"
    )


def _unpacked(trees: pa.BinaryScalar, parts: int) -> tuple[np.ndarray, list[CoverTree]]:
    with np.load(io.BytesIO(trees.as_py())) as arrays:
        names = CoverTree.__dataclass_fields__
        return arrays["places"], [CoverTree(**{n: arrays[f"{p}_{n}"] for n in names}) for p in range(parts)]


def _next_codebooks(trees: DataFrame, books: np.ndarray) -> np.ndarray:
    """Every entry moved to the floor of its parts' mean; those without parts stay."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
        for packed in (row for batch in batches for row in batch["trees"]):
            for part, tree in enumerate(_unpacked(packed, len(books))[1]):
                sums = np.cumsum(np.vstack([np.zeros_like(tree.points[:1]), tree.points * tree.copies[:, None]]), axis=0)
                counts = np.append(0, np.cumsum(tree.copies))
                for starts, ends, entry, _ in tree.assign(books[part]):
                    np.add.at(total[part], entry, sums[ends] - sums[starts])
                    np.add.at(n[part], entry, counts[ends] - counts[starts])
        part, entry = np.nonzero(n)
        yield pa.RecordBatch.from_pydict({
            "part": pa.array(part, pa.int32()), "entry": pa.array(entry, pa.int32()),
            "n": n[part, entry], "total": pa.array(list(total[part, entry]), pa.list_(pa.int64())),
        })

    sums = trees.select("trees").mapInArrow(add_up, "part int, entry int, n long, total array<long>")
    moved = books.copy()
    for row in sums_by(sums, ["part", "entry"], books.shape[2]).collect():
        moved[row["part"], row["entry"]] = [int(t) // row["n"] for t in row["total"]]
    return moved


def _codes(trees: DataFrame, books: np.ndarray) -> DataFrame:
    """One row (vec_id, label, code, error) per vector."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, packed in enumerate(batch["trees"]):
                places, block = _unpacked(packed, len(books))
                codes, error = np.zeros(places.shape, np.uint8), np.zeros(places.shape[1], np.int64)
                for part, tree in enumerate(block):
                    nearest = np.zeros(len(tree.points), np.int64)
                    for starts, ends, entry, _ in tree.assign(books[part]):
                        nearest[_spans(starts, ends)] = np.repeat(entry, ends - starts)
                    apart = ((tree.points - books[part][nearest]) ** 2).sum(1)
                    codes[part], error = nearest[places[part]], error + apart[places[part]]
                text = [bytes(c).hex() for c in codes.T]
                ids, labels = (batch[c].slice(i, 1).flatten() for c in ("vec_id", "label"))
                yield pa.RecordBatch.from_arrays(
                    [ids, labels, pa.array(text), pa.array(error)], names=["vec_id", "label", "code", "error"]
                )

    label = trees.schema["label"].dataType.elementType.simpleString()
    return trees.mapInArrow(encode, f"vec_id long, label {label}, code string, error long")


def compress(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors of (vec_id, label, embedding), and the codebooks.

    Returns rows (vec_id, label, code, error), the code having two hexadecimal
    digits a part and the error being the squared distance that the code
    leaves, in whole numbers of 1/1024; and an array of shape (parts, entries,
    components), of which every task gets a copy. Up to 256 entries fit.

    Codebooks start from the vectors with the smallest ids, null last; fewer
    vectors than entries give smaller ones. Vectors that ``integer_vectors``
    leaves out, or that differ in length from the first of these, have no
    code. Repeated rows and ids stay. No vectors give no rows and no entries.
    """
    whole = written(integer_vectors(vectors.select("vec_id", "label", "embedding")), "whole_vectors")
    ordered = [F.col("vec_id").asc_nulls_last(), F.col("embedding")]
    first = whole.orderBy(*ordered).select("embedding").first()
    length = len(first[0]) if first else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    alike = whole.where(F.size("embedding") == length)
    start = [r["embedding"] for r in alike.orderBy(*ordered).select("embedding").limit(entries).collect()]
    books = np.array(start, np.int64).reshape(len(start), parts, length // parts).swapaxes(0, 1)
    trees = written(_trees(alike, parts), "cover_trees")
    if start:
        for _ in range(rounds):
            books = _next_codebooks(trees, books)
    return _codes(trees, books), books


def compress_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Codes of all usable embeddings, with the error summed per label and a digest of the codebooks."""
    codes, books = compress(read_table(spark, root, "embeddings"))
    codes = written(codes, "vector_codes")
    per_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(per_label, codes["label"].eqNullSafe(per_label["of"])).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
