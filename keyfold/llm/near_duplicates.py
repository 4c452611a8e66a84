"""Near-duplicate texts by a chosen-path similarity join.

Two texts are linked when the Jaccard similarity of their five-word shingles is
``similarity`` or more.  Texts with the same word sequence are first folded into
one representative.  Each representative gets a sketch: for every coordinate,
the shingle that comes first in that coordinate's own shuffle.  Two texts agree
in a coordinate as often as their shingles overlap, so a coordinate's value is a
sampled token which similar texts are likely to share.

A run sends every text down a path of such tokens.  Buckets of at most
``BUCKET`` texts are compared pair by pair.  Larger ones are cut into cells that
share some leaders, and each cell is compared pair by pair.  Texts that this leaves
apart from the bucket's main piece are then compared with the whole bucket if they are
few; otherwise the bucket is split on a further token, chosen by the path so far.  Runs repeat with other tokens until a link of exactly
the wanted similarity is met with probability ``recall``; closer texts meet more
often.  A bucket reports spanning forests of its links, never all its pairs, so
a group of copies costs a few rows for each text.  Links that the sketch
cannot decide are checked on the full shingle sets.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.text import keyed, materialize, real_id, row_key
from keyfold.llm.wordhash import Words, mix, slices

SHINGLE = 5
SIMILARITY = 0.8
RECALL = 0.995
COORDINATES = 128
BUCKET = 512
LEADERS = 64
SPARE = 3
FIRST_DEPTH = 2
LAST_DEPTH = 24
# Blocks in which the texts of a class are compared: texts, and bytes of their shingles.
BLOCK = 2048
BLOCK_BYTES = 4 << 20
# Standard deviations of the sketch's estimate that count as undecided.
MARGIN = 3.5

_FACTORS = np.random.default_rng(5).integers(1, 2 ** 62, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def group_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``class_id`` and ``n_links``.

    ``class_id`` is the smallest id of the texts reachable over links; a text
    without links is its own class.  It is null only if no row of the class has an id.
    ``n_links`` counts the other rows of the class that are ``similarity`` alike or
    more, copies included.  Texts without words (null, empty, white space) are copies of
    each other.  Repeated ids keep one row per input row.
    """
    found = _find_classes(docs, doc_id, text, similarity, recall)
    copies = found.rows.groupBy("_seq").agg(F.count("*").alias("_copies"))
    links = count_links(found.classes, copies, found.sets, similarity)
    named = found.rows.join(copies, "_seq").join(links, "_seq", "left")
    least = found.rows.groupBy("_root").agg(F.min(real_id()).alias("_class"))
    return named.join(least, "_root").select(
        real_id().alias("doc_id"), F.col("_class").alias("class_id"),
        (F.col("_copies") - 1 + F.coalesce("_links", F.lit(0))).alias("n_links"))


@dataclass
class _Classes:
    rows: DataFrame     # _id, _sum, _seq (names the word sequence), _root (names the class)
    classes: DataFrame  # _seq and _root of texts with links
    sets: DataFrame     # _seq and _set, the shingles of texts with links


def _find_classes(docs: DataFrame, doc_id: str, text: str, similarity: float, recall: float) -> _Classes:
    sketches = materialize(
        keyed(docs, doc_id, text)
        .mapInArrow(_sketch, "_id long, _sum long, _seq long, _tokens binary"))
    # ``_seq`` names a word sequence; its texts are one node of the link graph.
    nodes = materialize(sketches.groupBy("_seq").agg(
        F.min("_id").alias("_id"), F.min("_tokens").alias("_tokens")))
    links, sets = verified(docs, nodes, candidate_links(nodes.filter("_seq <> 0"), similarity, recall),
                           doc_id, text, similarity)
    classes = materialize(components(links))
    rows = (sketches.select("_id", "_sum", "_seq").join(classes, "_seq", "left")
            .withColumn("_root", F.coalesce("_root", "_seq")))
    return _Classes(rows, classes, sets)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "_text"):
            words = Words(part.column("_text"))
            n = words.counts()
            sequence = words.runs(words.first[:-1], n).astype(np.int64)
            sequence[n == 0] = 0
            shingles, first = words.shingles(SHINGLE)
            full = np.flatnonzero(n)
            tokens = np.zeros((len(n), COORDINATES), np.uint16)
            if len(full):
                for i, factor in enumerate(_FACTORS):
                    least = np.minimum.reduceat(shingles * factor, first[:-1][full])
                    tokens[full, i] = mix(least).astype(np.uint16)
            yield pa.RecordBatch.from_arrays(
                [part.column("_id"), part.column("_sum"), pa.array(sequence),
                 pa.array([row.tobytes() for row in tokens], pa.binary())],
                ["_id", "_sum", "_seq", "_tokens"])


def candidate_links(nodes: DataFrame, similarity: float, recall: float) -> DataFrame:
    """Links ``a``, ``b`` (sequence names, a < b) with the sketch's ``estimate``."""
    runs = math.ceil(math.log(1 - recall) / math.log(1 - similarity ** FIRST_DEPTH))
    sketches = nodes.select("_seq", "_tokens")
    paths = sketches.mapInArrow(_first_paths(runs), "_seq long, _path long")
    paths = paths.withColumn("_asked", F.lit(None).cast("boolean"))
    found = []
    for depth in range(FIRST_DEPTH, LAST_DEPTH + 2):
        paths = materialize(paths)
        sizes = paths.groupBy("_path").agg(F.count("*").alias("_n")).filter("_n > 1")
        compared = materialize(
            _cells(paths.join(sizes, "_path")).join(sketches, "_seq")
            .groupBy("_cell").agg(F.min("_path").alias("_path"), F.collect_list(F.struct("_seq", "_tokens", "_lead")).alias("_all"))
            .select("_path", *[F.col(f"_all.{c}").alias(c) for c in ("_seq", "_tokens", "_lead")])
            .mapInArrow(_forests(similarity), "_open long, a long, b long, estimate double"))
        found.append(compared.filter("_open is null").drop("_open"))
        apart = compared.filter("_open is not null").select(F.col("_open").alias("_path"), F.col("a").alias("_seq")).distinct()
        if apart.isEmpty():
            break
        unfinished = paths.drop("_asked").join(apart.groupBy("_path").agg(F.count("*").alias("_apart")), "_path")
        asked = (unfinished.filter(F.col("_apart") <= BUCKET)
                 .join(apart.withColumn("_asked", F.lit(True)), ["_path", "_seq"], "left")
                 .select("_seq", "_path", F.coalesce("_asked", F.lit(False)).alias("_asked")))
        large = unfinished.filter(F.col("_apart") > BUCKET)
        if depth < LAST_DEPTH:
            split = large.join(sketches, "_seq").mapInArrow(_next_paths, "_seq long, _path long")
        else:
            split = _ask_all(large, apart)
        paths = asked.unionByName(split, allowMissingColumns=True)
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    return links.groupBy("a", "b").agg(F.max("estimate").alias("estimate"))


def _ask_all(members: DataFrame, apart: DataFrame) -> DataFrame:
    """Buckets that no token splits: compare the texts apart with the whole bucket, some at a time."""
    turns = F.ceil(F.col("_apart") / BUCKET)
    turn = F.pmod(F.xxhash64("_seq"), turns)
    return (members.join(apart.withColumn("_is_apart", F.lit(True)), ["_path", "_seq"], "left")
            .withColumn("_turn", F.explode(F.sequence(F.lit(0).cast("long"), turns - 1)))
            .select("_seq", F.xxhash64("_path", "_turn").alias("_path"),
                    (F.coalesce("_is_apart", F.lit(False)) & (turn == F.col("_turn"))).alias("_asked")))


def _cells(members: DataFrame) -> DataFrame:
    """Cut large buckets into cells of about ``BUCKET`` texts, each with all the bucket's leaders.

    ``_asked`` texts lead where there are any, else some picked by hash.  ``_lead`` is
    null where a comparison is the bucket's last.
    """
    cells = F.when(F.col("_n") <= BUCKET, 1).otherwise(F.ceil(F.col("_n") / (BUCKET - LEADERS)))
    picked = F.pmod(F.xxhash64("_path", "_seq"), F.ceil(F.col("_n") / LEADERS)) == 0
    own = F.pmod(F.xxhash64("_seq", "_path"), F.col("_cells"))
    everywhere = (F.col("_cells") > 1) & F.coalesce("_asked", picked)
    return (members.withColumn("_cells", cells)
            .withColumn("_lead", F.when(F.col("_asked").isNull() & (F.col("_cells") > 1), picked))
            .withColumn("_cell", F.explode(F.when(everywhere, F.sequence(F.lit(0).cast("long"), F.col("_cells") - 1))
                                           .otherwise(F.array(own))))
            # One column, so that the cells of a bucket are dealt to different tasks.
            .withColumn("_cell", F.xxhash64("_path", "_cell")).select("_seq", "_path", "_cell", "_lead"))


def _first_paths(runs: int):
    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = _matrix(batch.column("_tokens"))
            for run in range(runs):
                path = np.full(len(tokens), run + 1, np.uint64)
                for _ in range(FIRST_DEPTH):
                    path = _extend(path, tokens)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("_seq"), pa.array(path.astype(np.int64))], ["_seq", "_path"])
    return paths


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, COORDINATES)


def _extend(path: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """The path one token longer; which coordinate is sampled depends on the path."""
    choice = (mix(path) % np.uint64(COORDINATES)).astype(np.int64)
    token = tokens[np.arange(len(tokens)), choice].astype(np.uint64)
    return mix(path * np.uint64(31) + token + np.uint64(1))


def _next_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        path = batch.column("_path").to_numpy(zero_copy_only=False).astype(np.uint64)
        after = _extend(path, _matrix(batch.column("_tokens")))
        yield pa.RecordBatch.from_arrays([batch.column("_seq"), pa.array(after.astype(np.int64))], ["_seq", "_path"])


def _margin(similarity: float) -> float:
    return MARGIN * math.sqrt(similarity * (1 - similarity) / COORDINATES)


def _forests(similarity: float):
    """Per cell its links, thinned out; rows with ``_open`` name a bucket and a text ``a`` apart from its main piece."""
    def forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for path, names, column, leads in zip(
                    *(batch.column(c).to_pylist() for c in ("_path", "_seq", "_tokens", "_lead")), strict=True):
                tokens = np.frombuffer(b"".join(column), np.uint16).reshape(-1, COORDINATES)
                links = _thin_links(tokens, similarity)
                rows += [(None, *sorted((names[i], names[j])), estimate) for estimate, i, j in links]
                if leads and leads[0] is not None:
                    leaders = sorted((i for i, lead in enumerate(leads) if lead), key=names.__getitem__)
                    rows += [(path, names[i], None, None) for i in _apart(tokens, links, leaders, similarity)]
            columns = zip(*rows, strict=True) if rows else ((), (), (), ())
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["_open", "a", "b", "estimate"])
    return forests


def _apart(tokens: np.ndarray, links: list[tuple[float, int, int]], leaders: list[int], similarity: float) -> list[int]:
    """Texts that likely links do not join to the largest piece of the leaders.

    All cells of a bucket have the same leaders and so agree on that piece.
    """
    if not leaders:
        return list(range(len(tokens)))
    among = _pieces(len(leaders), _thin_links(tokens[leaders], similarity), similarity)
    main = leaders[Counter(among).most_common(1)[0][0]]
    piece = _pieces(len(tokens), links, similarity)
    return [i for i, root in enumerate(piece) if root != piece[main]]


def _pieces(n: int, links: list[tuple[float, int, int]], similarity: float) -> list[int]:
    root, likely = list(range(n)), similarity + _margin(similarity) / 2
    for estimate, i, j in links:
        if estimate >= likely:
            root[_root(root, j)] = _root(root, i)
    return [_root(root, i) for i in range(n)]


def _thin_links(tokens: np.ndarray, similarity: float) -> list[tuple[float, int, int]]:
    """Spanning forests of the strongest links.

    Sure links need one forest.  Links that may fail the later check get ``SPARE``
    forests without common links, so that one failure seldom parts a group.
    """
    low, sure = similarity - _margin(similarity), similarity + _margin(similarity)
    near, out = _agreement(tokens), {}
    for _ in range(SPARE):
        fresh = [(estimate, i, j) for estimate, i, j in _forest(near, low) if (i, j) not in out]
        out |= {(i, j): estimate for estimate, i, j in fresh}
        unsure = [(i, j) for estimate, i, j in fresh if estimate < sure]
        if not unsure:
            break
        i, j = np.array(unsure).T
        near[i, j] = near[j, i] = 0
    return [(estimate, i, j) for (i, j), estimate in out.items()]


def _agreement(tokens: np.ndarray) -> np.ndarray:
    """The share of coordinates in which each two texts agree."""
    if len(tokens) <= 32:
        return (tokens[:, None] == tokens[None]).mean(axis=2)
    same = np.zeros((len(tokens), len(tokens)), np.uint8)
    for one in np.ascontiguousarray(tokens.T):
        same += one[:, None] == one
    return same / COORDINATES


def _forest(near: np.ndarray, low: float) -> list[tuple[float, int, int]]:
    """The strongest spanning forest of the links of ``low`` or more, as (estimate, i, j) with i < j."""
    best, origin, links = near[0].copy(), np.zeros(len(near), np.int64), []
    done = np.zeros(len(near), bool)
    done[0], best[0] = True, -1
    for _ in range(len(near) - 1):
        i = int(best.argmax())
        if best[i] >= low:
            links.append((float(best[i]), *sorted((i, int(origin[i])))))
        elif best[i] < 0:
            break
        done[i], best[i] = True, -1
        closer = (near[i] > best) & ~done
        best[closer], origin[closer] = near[i][closer], i
    return links


def _root(root: list[int], i: int) -> int:
    while root[i] != i:
        root[i] = i = root[root[i]]
    return i


def verified(docs: DataFrame, nodes: DataFrame, links: DataFrame, doc_id: str, text: str,
             similarity: float) -> tuple[DataFrame, DataFrame]:
    """``a``, ``b`` of the links whose shingle sets are similar enough, and the sets of all named texts.

    An estimate far above the threshold stands; the others are settled on the
    shingle sets of the texts they name.
    """
    links = materialize(links)
    sure = similarity + _margin(similarity)
    open_links = links.filter(F.col("estimate") < sure).select("a", "b")
    asked = links.select(F.explode(F.array("a", "b")).alias("_seq")).distinct()
    one_each = nodes.join(asked, "_seq", "left_semi").select("_seq", "_id")
    sets = materialize(
        keyed(docs, doc_id, text).select("_id", "_text").join(one_each.hint("shuffle_hash"), "_id")
        .select("_seq", "_text").mapInArrow(_shingle_sets, "_seq long, _own long, _set binary")
        .filter("_seq = _own").groupBy("_seq").agg(F.min("_set").alias("_set")))
    settled = (open_links.join(sets.select(F.col("_seq").alias("a"), F.col("_set").alias("x")), "a")
               .join(sets.select(F.col("_seq").alias("b"), F.col("_set").alias("y")), "b")
               .mapInArrow(_settle(similarity), "a long, b long"))
    return materialize(links.filter(F.col("estimate") >= sure).select("a", "b").unionByName(settled)), sets


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "_text"):
            words = Words(part.column("_text"))
            own = words.runs(words.first[:-1], words.counts()).astype(np.int64)
            shingles, first = words.shingles(SHINGLE)
            short = (shingles >> np.uint64(24)).astype("<u8")
            # Five bytes tell the shingles of two texts apart.
            sets = [np.unique(short[i:j]).view(np.uint8).reshape(-1, 8)[:, :5].tobytes()
                    for i, j in zip(first[:-1], first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [part.column("_seq"), pa.array(own), pa.array(sets, pa.binary())], ["_seq", "_own", "_set"])


def _unpack(packed: bytes) -> np.ndarray:
    wide = np.zeros((len(packed) // 5, 8), np.uint8)
    wide[:, :5] = np.frombuffer(packed, np.uint8).reshape(-1, 5)
    return wide.view("<u8").ravel()


def _settle(similarity: float):
    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                x, y = _unpack(x.as_py()), _unpack(y.as_py())
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(both >= similarity * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return settle


def components(links: DataFrame) -> DataFrame:
    """``_seq`` and ``_root`` of every node in ``links``; linked nodes share a root.

    Each round joins every node to its least neighbour and contracts the graph,
    which at least halves it.  The rounds' maps are then followed from the last.
    """
    maps, edges = [], links
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = materialize(both.groupBy("a").agg(F.min("b").alias("m"))
                           .select(F.col("a").alias("_seq"), F.least("a", "m").alias("_root")))
        maps.append(step)
        edges = materialize(
            edges.join(step.select(F.col("_seq").alias("a"), F.col("_root").alias("x")), "a")
            .join(step.select(F.col("_seq").alias("b"), F.col("_root").alias("y")), "b")
            .filter("x <> y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct())
    if not maps:
        return links.select(F.col("a").alias("_seq"), F.col("b").alias("_root"))
    roots = maps.pop()
    while maps:
        after = roots.select(F.col("_seq").alias("_root"), F.col("_root").alias("_next"))
        roots = (maps.pop().join(after, "_root", "left")
                 .select("_seq", F.coalesce("_next", "_root").alias("_root")))
    return roots


def count_links(classes: DataFrame, copies: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """``_seq`` and ``_links``: the rows of other texts in the class that are alike enough.

    A class is cut into blocks of bounded size, and each two blocks are compared in one
    task, which returns one count for each text and no pairs.
    """
    members = classes.join(sets, "_seq").join(copies, "_seq")
    sizes = members.groupBy("_root").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK), F.ceil(F.sum(F.octet_length("_set")) / BLOCK_BYTES)).alias("_blocks"))
    own, other = F.pmod(F.xxhash64("_seq"), F.col("_blocks")), F.col("_other")
    pairs = (members.join(sizes, "_root").withColumn("_own", own)
             .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)))
             .groupBy(F.xxhash64("_root", F.least("_own", other), F.greatest("_own", other)).alias("_pair"))
             .agg(F.collect_list(F.struct("_seq", (F.col("_own") > other).alias("_second"), "_copies", "_set")).alias("_all")))
    return (pairs.select(*[F.col(f"_all.{c}").alias(c) for c in ("_seq", "_second", "_copies", "_set")])
            .mapInArrow(_count_partners(similarity), "_seq long, _links long")
            .groupBy("_seq").agg(F.sum("_links").alias("_links")))


def _count_partners(similarity: float):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                names, second, copies, packed = (batch.column(c)[at].values for c in ("_seq", "_second", "_copies", "_set"))
                second, copies = second.to_numpy(zero_copy_only=False).astype(bool), copies.to_numpy()
                sets = [_unpack(s) for s in packed.to_pylist()]
                sizes = np.array([len(s) for s in sets])
                shared = _shared(sets, second)
                one, two = (~second, second) if second.any() else (~second, ~second)
                alike = shared >= similarity * (sizes[one, None] + sizes[two] - shared)
                links = np.zeros(len(sets), np.int64)
                if second.any():
                    links[one], links[two] = alike @ copies[two], copies[one] @ alike
                else:
                    np.fill_diagonal(alike, False)
                    links = alike @ copies
                yield pa.RecordBatch.from_arrays([names, pa.array(links)], ["_seq", "_links"])
    return count


def _shared(sets: list[np.ndarray], second: np.ndarray) -> np.ndarray:
    """How many shingles each set of the first block shares with each of the second, or of the first again."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = held[column] > 1  # a shingle of one text is shared with none but itself
    alone = np.bincount(row[~common], minlength=len(sets))
    row, column = row[common], np.unique(column[common], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    one = ~second
    two = second if second.any() else one
    shared = np.zeros((one.sum(), two.sum()), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 1024):
        i, j = np.searchsorted(column, (first, first + 1024))
        has = np.zeros((len(sets), 1024), np.float32)
        has[row[i:j], column[i:j] - first] = 1
        shared += has[one] @ has[two].T
    if not second.any():
        shared[np.diag_indices(len(shared))] += alone
    return shared


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each group: that of the smallest id, a missing id last.

    Rows count as the same document if id and text are equal; such rows stay together.
    """
    rows = _find_classes(docs, doc_id, text, similarity, RECALL).rows
    name = F.struct(real_id().isNull().alias("none"), "_id", "_sum")
    kept = rows.groupBy("_root").agg(F.min(name).alias("_kept"))
    extra = rows.join(kept, "_root").filter(name != F.col("_kept")).select("_id", "_sum").distinct()
    key_id, key_sum = row_key(doc_id, text)
    return docs.join(extra.hint("shuffle_hash"), (key_id == extra["_id"]) & (key_sum == extra["_sum"]), "left_anti")
