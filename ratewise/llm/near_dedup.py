"""Near-duplicate documents by weighted minwise signatures that are built by throwing darts.

Every shingle (five consecutive words) owns a random process of darts.  A dart
has a time, a height within the shingle's weight and a coordinate of the
signature; each coordinate keeps its earliest dart.  Two documents keep the same
dart with a probability equal to their weighted Jaccard similarity.  The number
of darts follows the signature and hardly the length of the text.

1. Documents with equal signatures are joined first, so copies cost one row.
2. Groups of coordinates (bands) are hashed; documents that share a band meet.
   Within such a bucket the maximum spanning forest by estimated similarity
   keeps every threshold's components with fewer edges than documents.  Large
   buckets are dealt out to many tasks; what these leave apart meets again.
3. Edges near the threshold are checked on the shingles themselves.  Where that
   refutes an edge, all documents that the edges had connected meet again, and
   those still apart are compared shingle by shingle.
4. Classes are the connected components of the remaining edges, found by
   repeated joins; each carries its smallest doc_id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import BinaryType, DoubleType

from ratewise.llm.inputs import bounded_broadcast
from ratewise.llm.words import hash_runs, hash_words, mix
from ratewise.operators.materialize import stored

SHINGLE_WORDS = 5
COORDINATES, BANDS, BAND_ROWS = 512, 28, 6
#: Estimates from 512 coordinates with 2 bits each have a standard error of about 0.02 at 0.8.
MARGIN = 0.085
#: Members of a bucket that one task compares with each other; a larger bucket is dealt out in parts.
RUN = 1024
#: Shingles that weigh as much as one more member when documents are dealt out with their shingles.
MEMBER_SHINGLES = 2048
#: Texts whose darts are thrown together, few enough for the processor's cache.
BLOCK = 64
NONE = np.uint64(2**64 - 1)


def written(table: DataFrame) -> DataFrame:
    """``table`` as a file, so that what reads it has a short plan: the rounds below make hundreds of them."""
    return stored(table, "near-copies")


def throw_darts(elements: np.ndarray, owners: np.ndarray, n: int, k: int = COORDINATES,
                weights: np.ndarray | None = None) -> np.ndarray:
    """Signatures of ``n`` weighted sets, one row of ``k`` dart identities each; an empty set's row is all ones.

    ``elements`` are 64-bit hashes, ``owners`` the ascending number of the set that holds each.  Repeats
    of an element in a set change nothing.  Weights default to 1.
    """
    if weights is not None:  # one cell for each begun unit of weight; the last takes darts up to its height only
        cells = np.ceil(weights).astype(np.int64)
        cell = np.arange(cells.sum()) - np.repeat(np.cumsum(cells) - cells, cells)
        height = np.minimum(np.repeat(weights, cells) - cell, 1)
        elements = np.where(cell > 0, mix(np.repeat(elements, cells), 3) + cell.astype(np.uint64), np.repeat(elements, cells))
        owners = np.repeat(owners, cells)
    else:
        height = np.ones(len(elements))
    return earliest(elements, owners, height, n, k, np.log(k) + 3)


def earliest(elements: np.ndarray, owners: np.ndarray, height: np.ndarray, n: int, k: int, share: float) -> np.ndarray:
    """The earliest dart of each coordinate among those thrown until each coordinate expects ``share`` darts."""
    kept = np.full(n * k, NONE)
    sizes = np.bincount(owners, minlength=n)
    limit, weighted = (k * share / np.maximum(sizes, 1))[owners], len(height) and height.min() < 1
    todo, time, thrown = np.arange(len(elements)), np.zeros(len(elements)), 0
    while len(todo):
        left = float((limit[todo] - time).mean())
        ahead = int(np.clip(left + 1.5 * left**0.5 + 1, 1, 64))
        darts = np.arange(thrown, thrown + ahead).astype(np.uint64) * np.uint64(0x9FB21C651E98DF25)
        seeds = mix(elements[todo] + darts[:, None])
        waits = np.log(((seeds >> np.uint64(40)) + np.uint64(1)).astype(np.float32) * np.float32(2.0**-24))
        times = time - np.cumsum(waits, axis=0, dtype=np.float64)
        hit = times < limit[todo]
        if weighted:
            hit &= (mix(seeds, 5) >> np.uint64(40)) * 2.0**-24 < height[todo]
        where = np.flatnonzero(hit)
        chosen = seeds.ravel()[where]
        at = owners[todo[where % len(todo)]] * k + (chosen & np.uint64(0xFFFFFF)).astype(np.int64) % k
        early = times.ravel()[where].astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)
        np.minimum.at(kept, at, early | mix(chosen) >> np.uint64(32))
        more = times[-1] < limit[todo]
        todo, time, thrown = todo[more], times[-1, more], thrown + ahead
    kept = np.where(kept == NONE, NONE, kept & np.uint64(0xFFFFFFFF)).reshape(n, k)
    short = np.flatnonzero((kept == NONE).any(axis=1) & (sizes > 0))
    if len(short):  # a set with an empty coordinate throws for longer
        mine = np.isin(owners, short)
        kept[short] = earliest(elements[mine], np.searchsorted(short, owners[mine]), height[mine], len(short), k, share * 2)
    return kept


def signatures(texts: pa.Array) -> np.ndarray:
    """One signature per text, texts of like length together."""
    runs, offsets = hash_runs(*hash_words(texts), SHINGLE_WORDS)
    sizes, out = np.diff(offsets), np.full((len(texts), COORDINATES), NONE)
    order = np.argsort(sizes, kind="stable")
    order = order[sizes[order] > 0]
    at = 0
    while at < len(order):
        many = max(1, min(BLOCK, int(np.searchsorted(np.cumsum(sizes[order[at:at + BLOCK]]), 50_000))))
        rows = order[at:at + many]
        index = np.concatenate([np.arange(offsets[r], offsets[r + 1]) for r in rows])
        out[rows] = throw_darts(runs[index], np.repeat(np.arange(len(rows)), sizes[rows]), len(rows))
        at += many
    return out


def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text) to (doc_id, key of the signature, band hashes, two bits of every coordinate)."""
    for whole in batches:
        for begin in range(0, whole.num_rows, 2000):
            batch = whole.slice(begin, 2000)
            found = signatures(batch.column(1))
            rows = np.flatnonzero(found[:, 0] != NONE)
            found = found[rows]
            key, bands = np.zeros(len(rows), np.uint64), np.zeros((len(rows), BANDS), np.uint64)
            for i in range(COORDINATES):
                key = mix(key + found[:, i], i)
                if i < BANDS * BAND_ROWS:
                    band = i // BAND_ROWS
                    bands[:, band] = mix(bands[:, band] + found[:, i], band + 1)
            bits = np.packbits(np.concatenate([found & np.uint64(1), found >> np.uint64(1) & np.uint64(1)], axis=1)
                               .astype(np.uint8), axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.array(key.view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * BANDS, pa.int32()),
                                          pa.array(bands.view(np.int64).ravel())),
                 pa.array([row.tobytes() for row in bits], pa.binary())], names=["doc_id", "signature", "bands", "bits"])


def estimate(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Estimated similarity of one packed signature to others."""
    half = len(one) // 2
    apart = one ^ others
    differ = np.bitwise_count(apart[:, :half] | apart[:, half:]).sum(axis=1, dtype=np.int64)
    return (1 - differ / COORDINATES - 0.25) / 0.75


def spanning_forest(bits: np.ndarray, least: float) -> list[tuple[int, int, float]]:
    """Maximum spanning forest of a bucket's members over estimates of at least ``least``, grown from one member."""
    left = np.arange(1, len(bits))
    best, partner = estimate(bits[0], bits[1:]), np.zeros(len(left), np.int64)
    edges = []
    while len(left):
        i = int(best.argmax())
        new = left[i]
        if best[i] >= least:
            edges.append((int(partner[i]), int(new), float(best[i])))
        left, best, partner = np.delete(left, i), np.delete(best, i), np.delete(partner, i)
        if len(left):
            now = estimate(bits[new], bits[left])
            closer = now > best
            best[closer], partner[closer] = now[closer], new
    return edges


def link_cells(least: float, sure: float):
    """Turns rows (cell, large, band, signature, doc_id, bits) that are sorted by cell into edges, one cell at a time.

    A cell that is part of a large bucket also sends members on, to meet those of its other parts.
    """
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
            cells = table["cell"].to_numpy()
            begin = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]]) if len(cells) else np.zeros(1, int)
            yield edges_of(table, begin, least, sure)
            rest = table.slice(int(begin[-1]))
        if rest is not None and rest.num_rows:
            yield edges_of(rest, np.array([0, rest.num_rows]), least, sure)

    return link


def edges_of(table: pa.Table, bounds: np.ndarray, least: float, sure: float) -> pa.RecordBatch:
    """Edges (a, b, estimate) of the cells between ``bounds``, then (band, signature) of the members that go on.

    A member stays behind if a sure edge ties it to another one and no further member hangs on it.
    """
    found, onward, large = [], [], table["large"].to_numpy()
    worth = np.flatnonzero((np.diff(bounds) > 1) | large[bounds[:-1]])
    for a, b in zip(bounds[worth].tolist(), bounds[worth + 1].tolist()):
        bits = np.frombuffer(b"".join(table["bits"].slice(a, b - a).to_pylist()), np.uint8).reshape(b - a, -1)
        edges = spanning_forest(bits, least)
        found += [(a + i, a + j, s) for i, j, s in edges]
        if large[a]:
            inner = {i for i, _, _ in edges}
            behind = {j for _, j, s in edges if s >= sure and j not in inner}
            onward += [a + i for i in range(b - a) if i not in behind]
    one, two, similarity = map(list, zip(*found)) if found else ([], [], [])
    no_edge, no_member = [None] * len(onward), [None] * len(found)
    take = lambda name, rows: table[name].take(pa.array(rows, pa.int64())).combine_chunks()
    return pa.RecordBatch.from_arrays(
        [take("doc_id", one + no_edge), take("doc_id", two + no_edge), pa.array(similarity + no_edge, pa.float64()),
         take("band", no_member + onward), take("signature", no_member + onward)],
        names=["a", "b", "estimate", "band", "signature"])


def bucket_edges(members: DataFrame, signed: DataFrame, least: float, sure: float) -> tuple[DataFrame, DataFrame]:
    """Edges (a, b, estimate) between the members (band, signature) of each bucket, and the ``band`` of large buckets.

    ``signed`` has the members' doc_id and bits.
    Most members are alone in their bucket, so bits are fetched for the others only.
    A bucket of over ``RUN`` members is dealt out at random in parts of that
    size.  Every part links its own members, and those that no other member
    stands for meet again in the next round, until a round no longer halves
    them.  Members of different parts can still be apart then: see ``edges_across``.
    """
    kind, rounds, before, large = signed.schema["doc_id"].dataType.simpleString(), [], None, None
    while True:
        shared = written(members.groupBy("band").count().filter("count > 1"))
        large = large or shared.filter(F.col("count") > RUN).select("band")
        now = shared.filter(F.col("count") > RUN).agg(F.sum("count")).first()[0] or 0
        last = not now or before is not None and 2 * now > before
        dealt = members.join(bounded_broadcast(shared), "band").withColumn("parts", F.ceil(F.col("count") / RUN).cast("int")) \
            .withColumn("part", F.pmod(F.xxhash64(F.lit(len(rounds)), "band", "signature"), F.col("parts")))
        dealt = dealt.join(signed, "signature").select(
            F.when(F.col("parts") == 1, F.col("band")).otherwise(F.xxhash64("band", "part")).alias("cell"),
            (F.lit(not last) & (F.col("parts") > 1)).alias("large"), "band", "signature", "doc_id", "bits")
        found = written(dealt.repartition("cell").sortWithinPartitions("cell", "doc_id").mapInArrow(
            link_cells(least, sure), f"a {kind}, b {kind}, estimate double, band bigint, signature bigint"))
        rounds.append(found.filter("b IS NOT NULL").select("a", "b", "estimate"))
        if last:
            return reduce(DataFrame.union, rounds), large
        members, before = found.filter("b IS NULL").select("band", "signature"), now


@F.arrow_udf(BinaryType())
def shingles(texts: pa.Array) -> pa.Array:
    """The sorted distinct shingle hashes of each text."""
    runs, offsets = hash_runs(*hash_words(texts), SHINGLE_WORDS)
    return pa.array([np.unique(runs[a:b]).tobytes() for a, b in zip(offsets, offsets[1:])], pa.binary())


@F.arrow_udf(DoubleType())
def jaccard(one: pa.Array, two: pa.Array) -> pa.Array:
    def similarity(a: bytes, b: bytes) -> float:
        x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
        both = len(np.intersect1d(x, y, assume_unique=True))
        return both / max(len(x) + len(y) - both, 1)

    return pa.array([similarity(a.as_py(), b.as_py()) for a, b in zip(one, two)], pa.float64())


def components(edges: DataFrame) -> DataFrame:
    """(doc_id, class_id) of every end of ``edges`` (a, b): the smallest id that it is connected to.

    In each round every node links its neighbours to the smallest of them, then
    only its smaller neighbours; the edges turn into stars after a few rounds.
    Smallest neighbours are pre-aggregated, and no node's neighbours are gathered.
    """
    edges = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct())
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        wide = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        wide = wide.union(least.filter("a > m").toDF("a", "b")).distinct()
        least = wide.groupBy("a").agg(F.min("b").alias("m"))
        near = wide.join(least, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = written(near.union(least.toDF("a", "b")).filter("a > b").distinct())
        now = edges.agg(F.count("*"), F.countDistinct("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now[0] == now[1] and now == before:
            break
        before = now
    return edges.select(F.col("a").alias("doc_id"), F.col("b").alias("class_id")) \
        .union(edges.select(F.col("b").alias("doc_id"), F.col("b").alias("class_id")).distinct())


def deal_apart(members: DataFrame) -> DataFrame:
    """Deal ``members`` (key, label, weight, doc_id, ...) into cells where any two of one key with different labels meet.

    Keys with one label are left out.  Members with a key's heaviest label need
    only meet the others, so a large class with a few others around it costs
    hardly more rows than it has members.
    """
    sizes = members.groupBy("key", "label").agg(F.sum("weight").alias("weight")).groupBy("key") \
        .agg(F.max(F.struct("weight", "label")).alias("most"), F.sum("weight").alias("weight"), F.count("*").alias("labels")) \
        .filter("labels > 1").select("key", F.col("most.label").alias("most"), F.ceil(F.col("most.weight") / RUN).cast("int").alias("inner"),
                                     F.ceil((F.col("weight") - F.col("most.weight")) / RUN).cast("int").alias("outer"))
    is_most, spread = F.col("label") == F.col("most"), F.xxhash64("doc_id")
    part = F.when(is_most, F.pmod(spread, F.col("inner"))).otherwise(F.col("inner") + F.pmod(spread, F.col("outer"))).cast("int")
    others = F.filter(F.sequence(F.when(is_most, F.col("inner")).otherwise(0), F.col("inner") + F.col("outer") - 1),
                      lambda i: i != F.col("part"))
    return members.join(bounded_broadcast(written(sizes)), "key").withColumn("part", part).withColumn("other", F.explode(others)) \
        .withColumn("cell", F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other"))) \
        .drop("key", "weight", "most", "inner", "outer", "part", "other")


def links_between(labels: np.ndarray, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Pairs that ``near`` accepts and that connect all labels which any accepted pair connects."""
    labels, links = labels.copy(), []
    for i in range(len(labels) - 1):
        others = i + 1 + np.flatnonzero(labels[i + 1:] != labels[i])
        if len(others):
            others = others[near(i, others)]
            joined, where = np.unique(labels[others], return_index=True)
            links += [(i, int(j)) for j in others[where]]
            labels[np.isin(labels, joined)] = labels[i]
    return links


def by_shingles(sets: pa.ChunkedArray, threshold: float) -> Callable[[int, np.ndarray], np.ndarray]:
    """Tells which others' shingles have a Jaccard similarity of at least ``threshold`` to those of one."""
    sets = [np.frombuffer(s, np.uint64) for s in sets.to_pylist()]
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1].astype(np.int32)
    sets, mine = np.split(codes, np.cumsum(sizes)[:-1]), np.zeros(codes.max(initial=0) + 1, bool)

    def near(i: int, others: np.ndarray) -> np.ndarray:
        found = np.zeros(len(others), bool)
        alike = np.flatnonzero(np.minimum(sizes[others], sizes[i]) >= threshold * np.maximum(sizes[others], sizes[i]))
        if len(alike):
            these = others[alike]
            mine[sets[i]] = True
            both = np.add.reduceat(mine[np.concatenate([sets[j] for j in these])], np.r_[0, np.cumsum(sizes[these])[:-1]], dtype=np.int64)
            mine[sets[i]] = False
            found[alike] = both / (sizes[these] + sizes[i] - both) >= threshold
        return found

    return near


def connect_cells(column: str, test: Callable, least: float):
    """Turns rows (cell, label, doc_id, ``column``) that are sorted by cell into links (a, b) between labels."""
    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_cells(batches):
            labels = table["label"].combine_chunks().dictionary_encode().indices.to_numpy()
            links = np.array(links_between(labels, test(table[column], least)), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([table["doc_id"].take(pa.array(end)).combine_chunks() for end in links.T], names=["a", "b"])

    return connect


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each cell, from batches sorted by cell."""
    parts = []
    for batch in batches:
        cells = batch["cell"].to_numpy()
        bounds = [0, *(np.flatnonzero(cells[1:] != cells[:-1]) + 1).tolist(), len(cells)]
        for a, b in zip(bounds, bounds[1:]):
            if a < b:
                if parts and parts[0]["cell"][0].as_py() != cells[a]:
                    yield pa.Table.from_batches(parts)
                    parts = []
                parts.append(batch.slice(a, b - a))
    if parts:
        yield pa.Table.from_batches(parts)


def connect(dealt: DataFrame, column: str, test: Callable, least: float) -> DataFrame:
    """Links (a, b) between members of each cell with different labels, as ``test`` finds them in ``column``."""
    kind = dealt.schema["doc_id"].dataType.simpleString()
    return written(dealt.select("cell", "label", "doc_id", column).repartition("cell").sortWithinPartitions("cell")
                .mapInArrow(connect_cells(column, test, least), f"a {kind}, b {kind}"))


def by_estimate(bits: pa.ChunkedArray, least: float) -> Callable[[int, np.ndarray], np.ndarray]:
    """Tells which others' packed signatures have an estimated similarity of at least ``least`` to that of one."""
    bits = np.frombuffer(b"".join(bits.to_pylist()), np.uint8).reshape(len(bits), -1)
    return lambda i, others: estimate(bits[i], bits[others]) >= least


def edges_across(members: DataFrame, large: DataFrame, signed: DataFrame, edges: DataFrame, least: float) -> DataFrame:
    """Further edges (a, b) in ``large`` buckets, so that all members with an estimate of ``least`` are connected.

    A member's neighbour can be less similar to a third one than the member
    itself, so everything that ``edges`` leave apart is compared.
    """
    found = members.join(bounded_broadcast(large), "band").join(signed.select("signature", "doc_id"), "signature") \
        .join(components(edges), "doc_id", "left") \
        .select(F.col("band").alias("key"), F.coalesce("class_id", "doc_id").alias("label"), F.lit(1).alias("weight"), "doc_id", "signature")
    dealt = deal_apart(written(found)).join(signed.select("signature", "bits"), "signature")
    return connect(dealt, "bits", by_estimate, least)


def missed_links(texts: DataFrame, edges: DataFrame, classes: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) between ``classes`` that ``edges`` connect, found by comparing the shingles of their documents.

    Two documents, joined by a refuted edge and by nothing else, have been compared already.
    """
    members = written(components(edges).withColumnRenamed("class_id", "key").join(classes, "doc_id", "left")
                   .select("doc_id", "key", F.coalesce("class_id", "doc_id").alias("label")))
    open_keys = members.groupBy("key").agg(F.count("*").alias("n"), F.min("label").alias("a"), F.max("label").alias("b")) \
        .filter("n > 2 AND a != b").select("key")
    members = written(members.join(bounded_broadcast(written(open_keys)), "key"))
    sets = written(texts.join(bounded_broadcast(members), "doc_id").select("doc_id", "key", "label", shingles("text").alias("set")))
    return connect(deal_apart(sets.withColumn("weight", 1 + F.length("set") / (8 * MEMBER_SHINGLES))), "set", by_shingles, threshold)


def near_duplicates(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """(doc_id, class_id) of every document that has a near copy; all others are alone.

    Documents (doc_id, text) are near copies if the Jaccard similarity of their
    shingles reaches ``threshold``; a class is what such pairs connect.  A text
    of one to four words has one shingle, itself; one without words is alone.
    Repeated ids count as one document, and rows without an id are left out.
    """
    texts = documents.select("doc_id", "text").filter("doc_id IS NOT NULL")
    kind = texts.schema["doc_id"].dataType.simpleString()
    signed = written(texts.mapInArrow(sign, f"doc_id {kind}, signature bigint, bands array<bigint>, bits binary")
                  .withColumn("row", F.monotonically_increasing_id()))
    first = written(signed.groupBy("signature").agg(F.min("doc_id").alias("first"), F.min("row").alias("row")))
    copies = signed.select("signature", "doc_id").join(first, "signature").filter("doc_id > first") \
        .select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    # Rows with one signature also share its bands and bits, so any one of them gives both.
    one_each = signed.drop("doc_id").join(bounded_broadcast(first), ["signature", "row"]).withColumnRenamed("first", "doc_id")
    members, one_each = one_each.select(F.explode("bands").alias("band"), "signature"), one_each.select("signature", "doc_id", "bits")
    edges, large = bucket_edges(members, one_each, threshold - MARGIN, threshold + MARGIN)
    edges = written(edges.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.max("estimate").alias("estimate")))
    likely = edges.select("a", "b")
    if not large.isEmpty():
        likely = likely.union(edges_across(members, large, one_each, likely, threshold - MARGIN))
    sure = edges.filter(F.col("estimate") >= threshold + MARGIN).select("a", "b")
    close = edges.filter(F.col("estimate") < threshold + MARGIN)
    ids = written(close.select(F.col("a").alias("doc_id")).union(close.select("b")).distinct())
    sets = texts.join(bounded_broadcast(ids), "doc_id").select("doc_id", shingles("text").alias("set"))
    checked = close.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b") \
        .filter(jaccard("set_a", "set_b") >= threshold).select("a", "b")
    links = written(copies.union(sure).union(checked))
    classes = components(links)
    missed = missed_links(texts, likely, classes, threshold)
    return classes if missed.isEmpty() else components(links.union(missed))


def near_dedup(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row per row of ``documents``: its class (the smallest doc_id of its near copies) and whether it stays."""
    classes = near_duplicates(documents, threshold)
    return documents.select("doc_id").join(classes, "doc_id", "left") \
        .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id")) \
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))
