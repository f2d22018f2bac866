"""Near-duplicate documents by min-max hashing, with every link confirmed on full shingle sets.

Each hash function gives two signature values, the smallest and the largest hash of a
document's shingles: both agree between two documents with the probability of their
Jaccard similarity, at half the hash evaluations. Bands of signature values find
candidates.

Documents with equal sets form one class and are compared once. In every group of
classes that share a band, all are first compared with the one that shares most bands
with others, which joins a set of variants through their common original. Those still
apart are compared with another member for each band they share. What even then stays
apart is compared pair by pair in small groups. In large ones, pairs come from the
differences of each member's set from that of the first one compared: two sets can only
be similar if they differ from it in largely the same shingles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adreg.llm.components import components
from adreg.llm.tables import if_small, stored
from adreg.llm.text import Block, blocks, mix, prefix_sums, span_hashes, text_order

ROWS = 4
BANDS = 32  # 64 hash functions; two documents of similarity 0.8 share no band with probability 5e-8
_BLOCK = 400_000
_PAIR_BLOCK = 500_000
_SMALL_GROUP = 16
_FREQUENT = 200_000


def shingles(block: Block, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, as sorted text numbers and 64-bit hashes.

    A text with fewer than `width` words is one shingle; a text without words has none.
    """
    at, hashes = block.windows(width)
    short = np.flatnonzero((block.n_words > 0) & (block.n_words < width))
    starts = block.first_word[:-1][short]
    whole = span_hashes(prefix_sums(block.words), starts, starts + block.n_words[short])
    text = np.concatenate([block.word_text[at], short])
    hashes = np.concatenate([hashes, whole])
    order = text_order(text, hashes)
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return text[new], hashes[new]


def _bands(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """BANDS keys for each run of `hashes` that begins at `starts`."""
    factors = np.random.default_rng(2).integers(1, 2**63, BANDS * ROWS // 2, dtype=np.uint64) | np.uint64(1)
    keys = np.empty((len(starts), BANDS), dtype=np.uint64)
    for band in range(BANDS):
        key = np.full(len(starts), band, dtype=np.uint64)
        for factor in factors[band * ROWS // 2 : (band + 1) * ROWS // 2]:
            values = hashes * factor
            values ^= values >> np.uint64(32)
            key = mix(key * factor + np.minimum.reduceat(values, starts))
            key = mix(key * factor + np.maximum.reduceat(values, starts))
        keys[:, band] = key
    return keys


def signatures(documents: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit fingerprint of the shingle set (set_a, set_b), and its band keys."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for block in blocks(batch.column("text"), _BLOCK):
                text, hashes = shingles(block.lowered(), width)
                sizes = np.bincount(text, minlength=block.n)
                bounds = np.cumsum(sizes) - sizes
                filled = sizes > 0
                prints = np.zeros((2, block.n), dtype=np.uint64)
                keys = np.zeros((0, BANDS), dtype=np.uint64)
                if filled.any():
                    keys = _bands(hashes, bounds[filled])
                    prints[:, filled] = [np.add.reduceat(mix(hashes + np.uint64(salt)), bounds[filled]) for salt in (1, 2)]
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(filled * BANDS)).astype(np.int32)), pa.array(keys.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, block.n), pa.array(sizes), *(pa.array(x.view(np.int64)) for x in prints), lists],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "bands"])
                at += block.n

    return documents.select("doc_id", "text").mapInArrow(sign, f"doc_id {kind}, n_shingles long, set_a long, set_b long, bands array<long>")


def _in_pairs(judge: Callable[..., pa.Array], kind: str):
    """A function of two columns of texts, which gives `judge` the shingles of a block of pairs.

    `judge` gets the number of pairs and, ordered by pair and hash, the pair, hash and
    side (0 or 1) of each shingle, and whether the other side has it too.
    """
    def run(pairs: Iterator[tuple[pa.Array, pa.Array]], width: int) -> Iterator[pa.Array]:
        for left, right in pairs:
            out = []
            step = max(1, _PAIR_BLOCK * len(left) // max(1, left.nbytes + right.nbytes))
            for at in range(0, max(1, len(left)), step):
                sides = [shingles(Block(x.slice(at, step)).lowered(), width) for x in (left, right)]
                pair, hashes = (np.concatenate(x) for x in zip(*sides, strict=True))
                side = np.repeat([0, 1], [len(x[0]) for x in sides])
                order = text_order(pair, hashes)
                pair, hashes, side = pair[order], hashes[order], side[order]
                again = np.append(False, (pair[1:] == pair[:-1]) & (hashes[1:] == hashes[:-1]))[: len(pair)]
                out.append(judge(min(step, len(left) - at), pair, hashes, side, again | np.append(again[1:], False)[: len(pair)]))
            yield pa.concat_arrays(out)

    def of(width: int):
        def texts(pairs: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            yield from run(pairs, width)

        return F.arrow_udf(texts, kind)

    return of


def _reach(n: int, pair: np.ndarray, both: np.ndarray, similarity: float) -> np.ndarray:
    """Whether the sets of each pair reach `similarity`."""
    shared = np.bincount(pair[both], minlength=n) // 2
    union = np.bincount(pair, minlength=n) - shared
    return (100 * shared >= round(100 * similarity) * union) & (union > 0)


def _similar(width: int, similarity: float):
    """For two columns of texts, whether their shingle sets reach `similarity`."""
    return _in_pairs(lambda n, pair, hashes, side, both: pa.array(_reach(n, pair, both, similarity)), "boolean")(width)


def _differences(width: int, similarity: float):
    """For columns of a common text and of others, shingles that similar ones of the others share.

    With sets C, x and y, x and y differ in what lies in only one of their differences from
    C. If they are similar, that is at most a share t of their joint size, so the
    differences have at least o = (|Cx| + |Cy| - t(|x| + |y|)) / 2 shingles in common. In one
    order of all shingles, two of these (or one, if o is 1) are among all but the last
    o - 2 of either difference. Sets similar to C are already linked with each other, so y
    is taken as one that is not: `few` is how many shingles of any x meet it in `shared`
    places, `many` how many of y are needed to be met, none for other sets. `own` holds the difference.
    """
    t = (1 - similarity) / (1 + similarity)

    def judge(n: int, pair: np.ndarray, hashes: np.ndarray, side: np.ndarray, both: np.ndarray) -> pa.Array:
        common, own = (np.bincount(pair[side == s], minlength=n) for s in (0, 1))
        linked = _reach(n, pair, both, similarity)
        pair, hashes = pair[~both], hashes[~both]
        sizes = np.bincount(pair, minlength=n)
        least = np.maximum(1, np.ceil(sizes - own * (1 - similarity) / similarity - 1e-6))
        unlike = np.maximum(least, np.ceil((sizes + t * (common - own)) / 2 - 1e-6))
        few, many = (np.maximum(0, sizes - needed + np.minimum(needed, 2)).astype(np.int32) for needed in (unlike, np.where(linked, sizes + 2, least)))
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.array(hashes.view(np.int64)))
        return pa.StructArray.from_arrays([lists, pa.array(few), pa.array(many), pa.array(np.minimum(unlike, 2).astype(np.int32))], names=["own", "few", "many", "shared"])

    return _in_pairs(judge, "own array<long>, few int, many int, shared int")(width)


def _rarest(differences: DataFrame) -> Column:
    """For the stored column `_own` of `differences`, its `few` and `many` rarest shingles.

    In a large group some shingles are in most differences, and pairs that meet there say little.
    The counts of the _FREQUENT most frequent ones put these last; any order gives the same links.
    Shingles known to be in one difference only take their places but are left out, as nothing meets there.
    """
    counts = differences.select(F.explode("_own.own").alias("shingle")).groupBy("shingle").count().where("count > 1")
    counts = counts.orderBy(F.desc("count"), "shingle").limit(_FREQUENT).toArrow().sort_by("shingle")
    complete = len(counts) < _FREQUENT
    known = differences.sparkSession.sparkContext.broadcast([counts.column(c).to_numpy() for c in ("shingle", "count")])

    def choose(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        keys, count = known.value
        for lists, *numbers in batches:
            row, shingle = lists.value_parent_indices().to_numpy(), lists.flatten().to_numpy()
            at = np.minimum(np.searchsorted(keys, shingle), max(len(keys) - 1, 0))
            often = np.where(keys[at] == shingle, count[at], 0) if len(keys) else np.zeros(len(row), dtype=np.int64)
            order = np.lexsort((shingle, often, row))
            row, shingle, often = row[order], shingle[order], often[order]
            sizes = np.bincount(row, minlength=len(lists))
            rank = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            columns = []
            for n in numbers:
                chosen = (rank < n.to_numpy()[row]) & ((often > 0) | (not complete))
                bounds = np.append(0, np.cumsum(np.bincount(row[chosen], minlength=len(lists))))
                columns.append(pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(shingle[chosen])))
            yield pa.StructArray.from_arrays(columns, names=["few", "many"])

    return F.arrow_udf(choose, "few array<long>, many array<long>")("_own.own", "_own.few", "_own.many")


def _texts_of(documents: DataFrame, pairs: DataFrame) -> DataFrame:
    """Stored pairs (a, b) of doc_ids with their texts as _left and _right."""
    wanted = stored(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct(), "compared")
    texts = stored(documents.select("doc_id", "text").join(if_small(wanted), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "texts")
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("_left"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("_right"))
    return pairs.join(left, "a").join(right, "b")


def _confirmed(documents: DataFrame, pairs: DataFrame, width: int, similarity: float) -> DataFrame:
    """The pairs (a, b) of doc_ids whose texts reach `similarity`."""
    both = _texts_of(documents, stored(pairs, "pairs"))
    return stored(both.where(_similar(width, similarity)("_left", "_right")).select("a", "b"), "confirmed")


def _still_possible(documents: DataFrame, apart: DataFrame, leaders: DataFrame, width: int, similarity: float) -> DataFrame:
    """Pairs (a, b) of different components in the same group that can be similar."""
    def met(left: DataFrame, right: DataFrame, *on: str) -> DataFrame:
        right = right.select(*on, F.col("id").alias("b"), F.col("component").alias("_other"), F.col("size").alias("_size"))
        near_size = F.least("size", "_size") >= similarity * F.greatest("size", "_size") - 1e-6
        return left.withColumnRenamed("id", "a").join(right, list(on)).where((F.col("component") != F.col("_other")) & near_size)

    small = apart.where(F.col("n") <= _SMALL_GROUP)
    large = apart.where(F.col("n") > _SMALL_GROUP).join(leaders.withColumnRenamed("a", "leader"), "band").where("id != leader")
    large = stored(large.select(F.col("leader").alias("a"), F.col("id").alias("b"), "component", "size").distinct(), "large-groups")
    unlike = _texts_of(documents, large).select(F.col("a").alias("leader"), F.col("b").alias("id"), "component", "size", _differences(width, similarity)("_left", "_right").alias("_own"))
    unlike = stored(unlike, "differences")
    unlike = stored(unlike.withColumn("_rare", _rarest(unlike)).select("leader", "id", "component", "size", "_own.shared", "_rare"), "rarest-differences")
    few, many = (unlike.select("leader", "id", "component", "size", "shared", F.explode(f"_rare.{c}").alias("shingle")) for c in ("few", "many"))
    alike = met(few, many, "leader", "shingle").groupBy("leader", "a", "b", "shared").count().where("count >= shared")
    return _ordered(met(small, small, "band").select("a", "b").union(alike.select("a", "b")))


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _apart(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members, with their component, of the bands that hold more than one component."""
    grouped = members.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = grouped.groupBy("band").agg(F.min("component").alias("_low"), F.max("component").alias("_high")).where("_low != _high")
    return stored(grouped.join(mixed.select("band"), "band"), "apart")


def near_duplicates(documents: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """Group documents linked by a Jaccard similarity of their shingle sets of at least `similarity`.

    Words are runs of bytes other than white space, A-Z in lower case. Returns for each
    row doc_id, n_shingles, component_id (the smallest doc_id reachable) and kept (whether
    that is its own). Rows without words are linked with nothing and kept. Rows with
    equal shingle sets are linked, repeated rows among them; a null doc_id is never the smallest
    unless its group has no other.
    """
    signed = stored(signatures(documents, width), "signatures")
    classes = signed.where("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("first"), F.first("bands").alias("bands"))
    classes = stored(classes, "classes")
    members = classes.where("first IS NOT NULL").select(F.explode("bands").alias("band"), F.col("first").alias("id"), F.col("n_shingles").alias("size"))
    shared = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(members.join(shared, "band"), "bands")

    central = members.groupBy("id").agg(F.sum("n").alias("shares"))
    leader = F.max_by("id", F.struct("shares", -F.col("id"))).alias("a")
    leaders = stored(members.join(central, "id").groupBy("band").agg(leader), "leaders")
    pairs = members.join(leaders, "band").where("id != a").select("a", F.col("id").alias("b"))
    tested = stored(_ordered(pairs), "tested")
    links = _confirmed(documents, tested, width, similarity)
    groups = components(links)

    apart = _apart(members, groups)
    other = apart.groupBy("band").agg(F.max_by(F.struct("id", "component"), F.xxhash64("id", "band")).alias("other"))
    pairs = apart.join(other, "band").where("component != other.component").select(F.col("other.id").alias("a"), F.col("id").alias("b"))
    more = stored(_ordered(pairs).join(tested, ["a", "b"], "left_anti"), "tested")
    tested, found = tested.union(more), _confirmed(documents, more, width, similarity)
    if not found.isEmpty():
        links = links.union(found)
        groups = components(links)

    apart = _apart(apart.drop("component"), groups)
    rest = _still_possible(documents, apart, leaders, width, similarity)
    found = _confirmed(documents, rest.join(tested, ["a", "b"], "left_anti"), width, similarity)
    if not found.isEmpty():
        groups = components(links.union(found))

    groups = groups.withColumnRenamed("id", "first")
    found = classes.select("set_a", "set_b", "n_shingles", "first").join(groups, "first", "left")
    found = found.select("set_a", "set_b", "n_shingles", F.coalesce("component", "first").alias("component_id"))
    result = signed.select("doc_id", "n_shingles", "set_a", "set_b").join(found, ["set_a", "set_b", "n_shingles"], "left")
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return result.select("doc_id", "n_shingles", own.alias("component_id"), F.col("doc_id").eqNullSafe(own).alias("kept"))


def without_near_duplicates(documents: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """`documents` with one document of each near-duplicate group, that of the smallest doc_id.

    Repeated rows become one. Rows without a doc_id stay.
    """
    gone = near_duplicates(documents, width, similarity).where("NOT kept AND doc_id IS NOT NULL").select("doc_id").distinct()
    left = documents.join(if_small(stored(gone, "near-duplicates")), "doc_id", "left_anti").select(*documents.columns)
    repeated = not documents.groupBy("doc_id").count().where("count > 1").isEmpty()
    return left.dropDuplicates(["doc_id", "text"]) if repeated else left


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents of `root`, on shingles of two words."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), width=2)
