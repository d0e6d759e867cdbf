"""Near-duplicate documents by Order MinHash.

A text is a sequence of five-word shingles; a shingle that occurs again gets
the number of its occurrence, so that repeats count. Each sketch picks the
shingles with the smallest hashes and keeps them in text order. Two texts get
an equal sketch only if they share those shingles in that order, which is
likely for texts a few edits apart and unlikely for texts that merely use the
same phrases. Texts with an equal sketch are candidates, and a banded alignment
of their shingles decides.

Where very many different texts share a template, comparing all candidates would
cost the square of their number. There the rarest shingles of each text decide
who meets: two near-duplicates always have one of them in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.operators.components import connected_components
from larder.llm.staging import read_documents, stage

SHINGLE = 5
PLACE_BITS = np.uint64(30)
PLACES = np.uint64((1 << 30) - 1)
NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
#: Shingles worked on at a time, which bounds a task's memory.
SLICE = 100_000
#: Up to so many shingles a text is also compared without an equal sketch.
SHORT = 32
#: Texts with a rare shingle in common that one task compares with each other, and pairs it lists at a time.
BLOCK, PAIRS = 1_000, 1_000_000


def word_hashes(text: Column) -> Column:
    """Hashes of the lower-case words (runs of letters, marks and digits). One
    to four words are filled up to one shingle."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+"), "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    short = F.size(hashes).between(1, SHINGLE - 1)
    return F.when(short, F.concat(hashes, F.array_repeat(F.lit(0).cast("long"), SHINGLE - F.size(hashes)))).otherwise(hashes)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_hashes(words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of several texts, one after the other, and how many each text has.
    ``words`` holds all word hashes, ``lengths`` (5 or more each) how many belong to each text."""
    counts = lengths - (SHINGLE - 1)
    at = np.arange(counts.sum()) + np.repeat(np.arange(len(counts)) * (SHINGLE - 1), counts)
    out = words[at]
    for k in range(1, SHINGLE):
        out = _mix(out) + words[at + k]
    return _mix(out), counts


def numbered(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Shingles of several texts, each mixed with the number of its occurrence in its text."""
    text = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    own = shingles ^ _mix(text + np.uint64(1))
    order = np.argsort(own, kind="stable")
    new = np.concatenate([[True], own[order][1:] != own[order][:-1]])
    run = np.arange(len(own))
    occurrence = np.empty(len(own), np.uint64)
    occurrence[order] = run - np.maximum.accumulate(np.where(new, run, 0))
    return _mix(shingles + occurrence * np.uint64(0x9E3779B97F4A7C15))


def order_sketches(words: np.ndarray, lengths: np.ndarray, sketches: int, picks: int) -> np.ndarray:
    """One row of sketches for each text."""
    shingles, counts = shingle_hashes(words, lengths)
    starts = np.cumsum(counts) - counts
    labels = numbered(shingles, counts)
    place = np.arange(len(labels), dtype=np.uint64) - np.repeat(starts.astype(np.uint64), counts)
    odd = np.random.default_rng(7).integers(1 << 62, size=sketches).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.empty((len(counts), sketches), np.uint64)
    for k in range(sketches):
        left = ((labels * odd[k]) & ~PLACES) | place
        chosen = np.empty((picks, len(counts)), np.int64)
        for p in range(picks):
            least = np.minimum.reduceat(left, starts)
            chosen[p] = np.where(least == NONE, -1, starts + (least & PLACES).astype(np.int64))
            left[chosen[p][chosen[p] >= 0]] = NONE
        chosen.sort(axis=0)
        key = np.full(len(counts), k, np.uint64)
        for row in chosen:
            key = _mix(key) + np.where(row < 0, np.uint64(0), labels[row])
        out[:, k] = _mix(key)
    return out


def _sketch_batches(sketches: int, picks: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.asarray(batch.column("words").value_lengths()).astype(np.int64)
            ends = np.cumsum(lengths)
            begin = 0
            while begin < len(lengths):
                base = ends[begin] - lengths[begin]
                end = max(begin + 1, int(np.searchsorted(ends, base + SLICE, "right")))
                part = batch.slice(begin, end - begin)
                words = part.column("words").flatten().to_numpy(zero_copy_only=False).view(np.uint64)
                found = order_sketches(words, lengths[begin:end], sketches, picks).view(np.int64)
                keys = pa.ListArray.from_arrays(np.arange(0, found.size + 1, sketches, dtype=np.int32), found.ravel())
                yield pa.RecordBatch.from_arrays([part.column("_id"), keys], ["_id", "keys"])
                begin = end

    return sketch


def aligned(a: np.ndarray, b: np.ndarray, band: int) -> int:
    """Length of the longest common subsequence of ``a`` and ``b`` whose matches
    lie within ``band`` of the diagonal.

    One integer holds a whole row of the alignment table, a bit a column, so a
    row costs a few operations on long integers.
    """
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[:n] != b[:n])
    head = int(differ[0]) if len(differ) else n
    a, b = a[head:], b[head:]
    places: dict[int, list[int]] = {}
    for i, x in enumerate(a.tolist()):
        places.setdefault(x, []).append(i)
    # Very common values get their row of matches at once; there are at most 64.
    common = {x: sum(1 << i for i in at) for x, at in places.items() if len(at) > max(16, len(a) // 64)}
    full, window = (1 << len(a)) - 1, (1 << (2 * band + 1)) - 1
    row = full
    for j, x in enumerate(b.tolist()):
        if x in common:
            match = common[x] & (window << (j - band) if j >= band else window >> (band - j))
        else:
            match = 0
            for i in places.get(x, ()):
                if abs(i - j) <= band:
                    match |= 1 << i
        if match:
            both = row & match
            row = ((row + both) | (row - both)) & full
    return head + len(a) - row.bit_count()


def same_text(a: np.ndarray, b: np.ndarray, similarity: float) -> bool:
    """Whether the shingles that ``a`` and ``b`` have in common, in order, make up
    at least ``similarity`` of all their shingles."""
    total = len(a) + len(b)
    need = similarity * total / (1 + similarity) - 1e-9
    if min(len(a), len(b)) < need:
        return False
    known = set(a.tolist())
    if sum(x in known for x in b.tolist()) < need:
        return False
    # Each step off the diagonal is a shingle without a partner.
    return aligned(a, b, int(total - 2 * need) + 1) >= need


def _shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = np.asarray(batch.column("words").value_lengths()).astype(np.int64)
        words = batch.column("words").flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        if len(lengths):
            shingles, counts = shingle_hashes(words, lengths)
            ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(ends, shingles.view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("_id"), lists], ["_id", "shingles"])


def verify_pairs(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``(a, b)`` whose texts are near-duplicates; ``texts(_id, shingles)`` holds the texts."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = zip(batch.column("sa"), batch.column("sb"), strict=True)
            same = [same_text(*(x.values.to_numpy(zero_copy_only=False) for x in pair), similarity) for pair in sides]
            yield batch.select(["a", "b"]).filter(pa.array(same, pa.bool_()))

    left = texts.select(F.col("_id").alias("a"), F.col("shingles").alias("sa"))
    right = texts.select(F.col("_id").alias("b"), F.col("shingles").alias("sb"))
    # A text may be in very many pairs; dealing pairs out anew spreads them.
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "sa", "sb").repartition("a", "b")
    return both.mapInArrow(check, "a long, b long")


def _first_pairs(members: DataFrame) -> DataFrame:
    """Each member of a bucket with one of them, the same for the whole bucket."""
    pivot = members.groupBy("bucket").agg(F.min_by("_id", F.xxhash64("_id", F.col("band") % 3)).alias("p"))
    pairs = members.join(pivot, "bucket").where("_id <> p")
    return pairs.select(F.least("_id", "p").alias("a"), F.greatest("_id", "p").alias("b")).distinct()


def _mixed_buckets(members: DataFrame) -> DataFrame:
    """``(bucket, n)`` for buckets whose members are not all in one component yet."""
    ends = F.min("component").alias("lo"), F.max("component").alias("hi")
    return members.groupBy("bucket").agg(*ends, F.count(F.lit(1)).alias("n")).where("lo < hi").select("bucket", "n")


def _more_pairs(members: DataFrame, near: int) -> DataFrame:
    """Pairs of a bucket that are not in one component yet.

    Buckets of up to ``near + 1`` members are compared in full. Members of larger
    ones are sorted by their next sketch, which brings similar ones together, and
    each is paired with the last one before it that is in another component. So
    a large bucket gives no more pairs than it has members, and a text beside a
    large component still meets another of its members in every bucket.
    """
    other = members.select("_id", (F.col("band") - 1).alias("band"), F.col("bucket").alias("next"))
    listed = members.join(_mixed_buckets(members), "bucket").join(other, ["_id", "band"], "left")
    order = Window.partitionBy("bucket").orderBy("next", F.xxhash64("_id", "bucket", "next"), "_id")
    me, so_far = F.struct("_id", "component"), order.rowsBetween(Window.unboundedPreceding, 0)
    after = [F.lead(me, k).over(order) for k in range(1, near + 1)]
    listed = listed.select("*", F.array(*after).alias("after"), F.lag(me).over(order).alias("before"))
    change = F.when(F.col("before.component") != F.col("component"), F.col("before"))
    listed = listed.withColumn("last", F.last(change, ignorenulls=True).over(so_far))
    others = F.when(F.col("n") <= near + 1, F.col("after")).otherwise(F.array("last"))
    others = F.filter(others, lambda x: x["component"] != F.col("component"))
    pairs = listed.select("_id", F.explode(others["_id"]).alias("o"))
    return pairs.select(F.least("_id", "o").alias("a"), F.greatest("_id", "o").alias("b")).distinct()


def _numbered_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = np.asarray(batch.column("shingles").value_lengths()).astype(np.int64)
        if len(counts):
            labels = numbered(batch.column("shingles").flatten().to_numpy(zero_copy_only=False).view(np.uint64), counts)
            ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(ends, labels.view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("_id"), lists], ["_id", "labels"])


def _cell_pairs(similarity: float):
    """Lists the pairs of each cell that can be near-duplicates and are in different
    components, from rows sorted by cell and component."""

    def listed(rows: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        cell, component, ids, n, place, side = (rows[x] for x in ("cell", "component", "_id", "n", "place", "side"))
        at = np.arange(len(cell))
        cells = np.flatnonzero(cell[1:] != cell[:-1]) + 1
        runs = np.flatnonzero((cell[1:] != cell[:-1]) | (component[1:] != component[:-1])) + 1
        first = np.append(runs, len(cell))[np.searchsorted(runs, at, "right")]
        count = np.append(cells, len(cell))[np.searchsorted(cells, at, "right")] - first
        total, begin = np.cumsum(count), 0
        while begin < len(cell):
            base = total[begin] - count[begin]
            end = max(begin + 1, int(np.searchsorted(total, base + PAIRS, "right")))
            own = count[begin:end]
            i = np.repeat(at[begin:end], own)
            j = np.arange(len(i)) + np.repeat(first[begin:end] - (np.cumsum(own) - own), own)
            # No more than the shingles from this one on can be common, if it is the first that is.
            rest = np.minimum(n[i] - place[i], n[j] - place[j]) + 1
            good = (rest >= similarity * (n[i] + n[j]) / (1 + similarity) - 1e-9) & ((side[i] != side[j]) | (side[i] == 2))
            a, b = ids[i[good]], ids[j[good]]
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])
            begin = end

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] = {}
        for batch in batches:
            new = {x: batch.column(x).to_numpy(zero_copy_only=False) for x in batch.schema.names}
            held = {x: np.concatenate([held[x], v]) for x, v in new.items()} if held else new
            # The last cell may go on in the next batch.
            done = int(np.searchsorted(held["cell"], held["cell"][-1])) if len(held["cell"]) else 0
            if done:
                yield from listed({x: v[:done] for x, v in held.items()})
                held = {x: v[done:] for x, v in held.items()}
        if held:
            yield from listed(held)

    return pairs


def rare_shingle_pairs(texts: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``(a, b)`` of ``texts(_id, component, shingles)`` in different
    components, among them every pair of near-duplicates.

    Near-duplicates have at least ``similarity`` of the shingles of either text
    in common. So if all texts sort their shingles in one order, two of them share
    one of the first, as many as may differ and one more. The order is rarest
    first, which leaves out what a template gives to all. Texts that share such a
    shingle are dealt into blocks, and each two blocks meet in a cell of their own.
    """
    labels = texts.select("_id", "shingles").mapInArrow(_numbered_batches, "_id long, labels array<long>")
    each = stage(labels.select("_id", F.size("labels").alias("n"), F.explode("labels").alias("label")), "shingles")
    ranked = each.join(each.groupBy("label").agg(F.count(F.lit(1)).alias("texts")), "label")
    ranked = ranked.withColumn("place", F.row_number().over(Window.partitionBy("_id").orderBy("texts", "label")))
    first = ranked.where(F.col("place") <= F.col("n") - F.ceil(F.col("n") * similarity - 1e-9) + 1).where("texts > 1")
    first = stage(first.join(texts.select("_id", "component"), "_id").drop("texts"), "rare-shingles")

    ends = F.min("component").alias("lo"), F.max("component").alias("hi")
    shared = first.groupBy("label").agg(*ends, F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks")).where("lo < hi")
    dealt = first.join(shared.select("label", "blocks"), "label")
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("_id", "label"), F.col("blocks")))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    side = F.when(F.col("own") == F.col("other"), 2).when(F.col("own") < F.col("other"), 0).otherwise(1)
    cell = F.xxhash64("label", F.least("own", "other"), F.greatest("own", "other"))
    cells = dealt.select(cell.alias("cell"), "component", "_id", "n", "place", side.alias("side"))
    cells = cells.repartition("cell").sortWithinPartitions("cell", "component")
    return cells.mapInArrow(_cell_pairs(similarity), "a long, b long").distinct()


def near_duplicate_classes(
    docs: DataFrame, similarity: float = 0.8, sketches: int = 24, picks: int = 5, near: int = 8
) -> DataFrame:
    """``(doc_id, class_id, kept)`` for every row of ``docs(doc_id, text)``.

    ``class_id`` is the smallest ``doc_id`` that can be reached over links of at
    least ``similarity``; only that document is kept. Texts with the same words
    are one text throughout, so thousands of copies cost no more than one.
    Texts without a word are alike only when equal; null and empty texts are.

    Two texts at similarity 0.8 share a given sketch with a chance of about a
    third, so 24 sketches miss such a pair once in ten thousand. Short texts have
    fewer shingles to pick from and miss more often, so texts of up to ``SHORT``
    shingles are compared by their rarest shingles, which misses none. Inside a
    bucket of equal sketches everybody is first compared with one member; then
    members that are not connected yet are compared, in full in buckets of up to
    ``near + 1`` texts. Texts of larger buckets that are still in several
    components are compared wherever their rarest shingles allow a link.
    """
    rows = docs.select("doc_id", word_hashes(F.col("text")).alias("words"), F.coalesce("text", F.lit("")).alias("text"))
    same = F.when(F.size("words") > 0, F.struct(F.xxhash64("words").alias("x"), F.xxhash64(F.lit(1), "words").alias("y")))
    same = F.coalesce(same, F.struct(F.xxhash64("text").alias("x"), F.lit(0).cast("long").alias("y")))
    known = stage(rows.select("doc_id", same.alias("same")), "text-hashes")
    texts = known.groupBy("same").agg(F.min("doc_id").alias("_id"))
    first = stage(texts.select("_id"), "distinct-texts")
    words = docs.select(F.col("doc_id").alias("_id"), word_hashes(F.col("text")).alias("words")).where("size(words) > 0")
    sketched = words.mapInArrow(_sketch_batches(sketches, picks), "_id long, keys array<long>")
    keys = sketched.join(first, "_id", "left_semi").select("_id", F.posexplode("keys").alias("band", "bucket"))
    full = keys.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = stage(keys.join(full, "bucket", "left_semi"), "buckets")
    shared = members.select("_id", F.lit(True).alias("shared")).distinct()
    asked = words.join(first, "_id", "left_semi").join(shared, "_id", "left")
    asked = asked.where(F.col("shared") | (F.size("words") < SHORT + SHINGLE)).select("_id", "words")
    needed = stage(asked.mapInArrow(_shingle_batches, "_id long, shingles array<long>"), "candidate-texts")

    links = stage(verify_pairs(_first_pairs(members), needed, similarity), "links")
    found = stage(connected_components(links), "components")

    def placed(rows: DataFrame) -> DataFrame:
        known = rows.join(found.withColumnRenamed("node", "_id"), "_id", "left")
        return known.withColumn("component", F.coalesce("component", "_id"))

    tested = stage(_more_pairs(placed(members), near), "pairs")
    links = links.unionAll(stage(verify_pairs(tested, needed, similarity), "links"))
    found = stage(connected_components(links), "components")
    large = _mixed_buckets(placed(members)).where(F.col("n") > near + 1)
    open_texts = members.join(large, "bucket", "left_semi").select("_id")
    open_texts = open_texts.unionAll(needed.where(F.size("shingles") <= SHORT).select("_id")).distinct()
    pairs = rare_shingle_pairs(placed(needed.join(open_texts, "_id", "left_semi")), similarity)
    pairs = stage(pairs.join(tested, ["a", "b"], "left_anti"), "pairs")
    links = links.unionAll(stage(verify_pairs(pairs, needed, similarity), "links"))
    found = stage(connected_components(links), "components")
    classes = texts.join(found.withColumnRenamed("node", "_id"), "_id", "left")
    classes = classes.select("same", F.coalesce("component", "_id").alias("class_id"))
    return known.join(classes, "same").select("doc_id", "class_id", (F.col("doc_id") == F.col("class_id")).alias("kept"))


def near_duplicates(spark: SparkSession, table_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_documents(spark, table_dir, "doc_id", "text"))
