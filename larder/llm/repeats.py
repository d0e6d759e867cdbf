"""Exact removal of passages that repeat across documents.

A string of ``least`` bytes that an earlier document holds too is removed, at
every place where it starts. Repeats come from a suffix array: sorted suffixes
put equal beginnings side by side, and the common prefix of neighbours bounds
the intervals of suffixes that share one, each with all its occurrences.

Sorting every suffix of a large corpus would move each text many times over, so
the array is built in parts that need nothing from each other. Every window of
``least`` bytes has an anchor, the piece with the smallest hash in it. Equal
windows have equal anchors, so the part an anchor belongs to sees all their
copies. Anchors that occur once are found first, from hashes alone, and their
windows, most of the corpus, are never moved. Anchors that occur very often, as in
a passage of every third document or a long run of one character, would fill one
part. Their windows are first reduced to one row per string and piece of text, and
only the smallest document of each string comes back.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.staging import read_documents, stage
from larder.session import scratch_path

#: Bytes of text in a bucket of documents, and behind one part of the suffix array.
BUCKET_BYTES, PART_BYTES = 16_000_000, 8_000_000
#: Bytes in an anchor, and bytes of text taken at a time.
ANCHOR, SLICE = 20, 1_000_000
#: Occurrences up to which the windows of an anchor are sorted in one part.
COMMON = 10_000


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def anchors(data: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of one run of bytes: the hash of each, the first window it
    stands for, and the window after its last. A window takes the leftmost of
    its smallest pieces, so its bytes alone decide."""
    one = data.astype(np.uint64)
    four = one[:-3] | one[1:-2] << np.uint64(8) | one[2:-1] << np.uint64(16) | one[3:] << np.uint64(24)
    eight = _mix(four[:-4] | four[4:] << np.uint64(32))
    hashes = _mix(_mix(eight[:-12] + _mix(eight[8:-4])) + four[16:])
    low = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    width, span = 1, least - ANCHOR + 1
    while width < span:
        step = min(width, span - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    at = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    return hashes[at[first]], first, np.append(first[1:], len(at))


def _document_anchors(rows: pd.DataFrame, least: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Anchors of a bucket, some documents at a time: text, hashes, documents and windows."""
    texts = [(i, t.encode("utf-8", "surrogatepass")) for i, t in zip(rows["doc_id"], rows["text"], strict=True)]
    texts = [(i, t) for i, t in texts if len(t) >= least]
    begin = 0
    while begin < len(texts):
        end, size = begin, 0
        while end < len(texts) and (end == begin or size + len(texts[end][1]) <= SLICE):
            size += len(texts[end][1])
            end += 1
        part = texts[begin:end]
        data = np.frombuffer(b"".join(t for _, t in part), np.uint8)
        lengths = np.array([len(t) for _, t in part])
        starts = np.cumsum(lengths) - lengths
        hashes, first, after = anchors(data, least)
        # Cut the runs of windows at the ends of documents.
        owner = np.searchsorted(starts, first, "right") - 1
        inside = np.minimum(after, starts[owner] + lengths[owner] - least + 1)
        kept = [(hashes, owner, first, inside)]
        over = np.flatnonzero(after > starts[owner] + lengths[owner])
        while len(over):
            owner, hashes, after = owner[over] + 1, hashes[over], after[over]
            inside = np.minimum(after, starts[owner] + lengths[owner] - least + 1)
            kept.append((hashes, owner, starts[owner], inside))
            over = np.flatnonzero(after > starts[owner] + lengths[owner])
        hashes, owner, first, inside = (np.concatenate(x) for x in zip(*kept, strict=True))
        real = inside > first
        hashes, owner, first, inside = hashes[real], owner[real], first[real], inside[real]
        order = np.argsort(first, kind="stable")
        ids = np.array([i for i, _ in part], np.int64)
        yield data, hashes[order], np.stack([ids[owner], first - starts[owner]])[:, order], first[order], inside[order]
        begin = end


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def window_hashes(data: np.ndarray, starts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit hashes of each window ``data[start : start + least]``, together
    long enough that different strings never meet in practice."""
    x, y = np.zeros(len(starts), np.uint64), np.ones(len(starts), np.uint64)
    for at in range(0, least, 8):
        word = np.zeros(len(starts), np.uint64)
        for k in range(at, min(at + 8, least)):
            word = word << np.uint64(8) | data[starts + k]
        x, y = _mix(x + word), _mix((y ^ word) * np.uint64(0x9E3779B97F4A7C15))
    return x.view(np.int64), y.view(np.int64)


def repeated_windows(data: np.ndarray, starts: np.ndarray, docs: np.ndarray, least: int) -> np.ndarray:
    """For each window ``data[start : start + least]`` whether a smaller document has it too.

    ``order`` is the suffix array of the starts to the depth of ``least``; a
    common prefix of that length joins neighbours into one interval, whose
    smallest document keeps the string.
    """
    words = []
    for at in range(0, least, 8):
        word = np.zeros(len(starts), np.uint64)
        for k in range(8):
            word <<= np.uint64(8)
            if at + k < least:
                word |= data[starts + at + k]
        words.append(word)
    order = np.lexsort(words[::-1])
    split = np.zeros(len(order), bool)
    split[:1] = True
    for word in words:
        row = word[order]
        split[1:] |= row[1:] != row[:-1]
    interval = np.cumsum(split) - 1
    smallest = np.minimum.reduceat(docs[order], np.flatnonzero(split)) if len(order) else docs
    out = np.empty(len(order), bool)
    out[order] = docs[order] > smallest[interval]
    return out


def repeated_spans(texts: DataFrame, parts: int, least: int) -> DataFrame:
    """``(bucket, doc_id, start, end)`` in bytes: strings of ``texts(bucket, doc_id,
    text)`` that a smaller ``doc_id`` holds too. Spans may overlap."""

    def ask(rows: pd.DataFrame) -> pd.DataFrame:
        found = [h for _, h, *_ in _document_anchors(rows.sort_values("doc_id"), least)]
        hashes, counts = np.unique(np.concatenate(found) if found else np.zeros(0, np.uint64), return_counts=True)
        part = hashes % np.uint64(parts)
        out = [(p, rows["bucket"].iloc[0], hashes[part == p].tobytes(), counts[part == p].astype("i8").tobytes()) for p in range(parts)]
        return pd.DataFrame(out, columns=["part", "bucket", "hashes", "counts"])

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        asked = [np.frombuffer(x, np.uint64) for x in rows["hashes"]]
        every, place = np.unique(np.concatenate(asked), return_inverse=True)
        total = np.zeros(len(every), np.int64)
        np.add.at(total, place, np.frombuffer(b"".join(rows["counts"]), np.int64))
        own = np.split(total[place], np.cumsum([len(x) for x in asked])[:-1])
        often = [x[(n > 1) & (n <= COMMON)].tobytes() for x, n in zip(asked, own, strict=True)]
        common = [x[n > COMMON].tobytes() for x, n in zip(asked, own, strict=True)]
        return pd.DataFrame({"bucket": rows["bucket"], "often": often, "common": common})

    def send(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        often = np.sort(np.frombuffer(b"".join(answers["often"]), np.uint64))
        sent: list[list[tuple]] = [[] for _ in range(parts)]
        for data, hashes, place, first, after in _document_anchors(rows.sort_values("doc_id"), least):
            part = np.where(_among(hashes, often), (hashes % np.uint64(parts)).astype(np.int64), -1)
            for p in np.unique(part[part >= 0]):
                own = np.flatnonzero(part == p)
                size = after[own] - first[own] + least - 1
                at = np.arange(size.sum()) + np.repeat(first[own] - (np.cumsum(size) - size), size)
                sent[p].append((data[at], size, place[0][own], place[1][own]))
        out = [
            (p, rows["bucket"].iloc[0], *(np.concatenate(x).astype(t).tobytes() for x, t in zip(zip(*s), ("u1", "i8", "i8", "i8"))))
            for p, s in enumerate(sent) if s
        ]
        return pd.DataFrame(out, columns=["part", "bucket", "data", "sizes", "docs", "starts"])

    def common_windows(rows: pd.DataFrame, answers: pd.DataFrame) -> Iterator[tuple[np.ndarray, ...]]:
        """Windows of common anchors, some at a time: two hashes, document and start of each."""
        common = np.sort(np.frombuffer(b"".join(answers["common"]), np.uint64))
        if not len(common):
            return
        for data, hashes, place, first, after in _document_anchors(rows.sort_values("doc_id"), least):
            own = np.flatnonzero(_among(hashes, common))
            if len(own):
                count = after[own] - first[own]
                shift = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                x, y = window_hashes(data, np.repeat(first[own], count) + shift, least)
                yield x, y, np.repeat(place[0][own], count), np.repeat(place[1][own], count) + shift

    def reduce(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"x": [], "y": [], "doc_id": []}, dtype="int64")]
        for x, y, docs, _ in common_windows(rows, answers):
            found.append(pd.DataFrame({"x": x, "y": y, "doc_id": docs}).groupby(["x", "y"], as_index=False).min())
        out = pd.concat(found).groupby(["x", "y"], as_index=False).min()
        return out.assign(bucket=rows["bucket"].iloc[0] if len(rows) else 0)

    def mark(key: tuple, rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        answers = known[known["common"].notna()]
        smallest = known[known["common"].isna()][["x", "y", "doc_id"]].rename(columns={"doc_id": "smallest"})
        out = [pd.DataFrame({"bucket": [], "doc_id": [], "start": [], "end": []}, dtype="int64")]
        for x, y, docs, starts in common_windows(rows, answers) if len(smallest) else ():
            each = pd.DataFrame({"x": x, "y": y, "doc_id": docs, "start": starts}).merge(smallest, on=["x", "y"])
            each = each[each["doc_id"] > each["smallest"]].sort_values(["doc_id", "start"])
            doc, start = each["doc_id"].to_numpy(), each["start"].to_numpy()
            new = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1)])[: len(doc)])
            last = np.append(new[1:], len(doc))[: len(new)] - 1
            out.append(pd.DataFrame({"bucket": key[0], "doc_id": doc[new], "start": start[new], "end": start[last] + least}))
        return pd.concat(out)

    def match(rows: pd.DataFrame) -> pd.DataFrame:
        join = lambda name, kind: np.frombuffer(b"".join(rows[name]), kind)
        data, sizes, docs, starts = join("data", "u1"), join("sizes", "i8"), join("docs", "i8"), join("starts", "i8")
        buckets = np.repeat(rows["bucket"], [len(x) // 8 for x in rows["sizes"]]).to_numpy()
        count = sizes - least + 1
        row = np.repeat(np.arange(len(sizes)), count)
        shift = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        found = np.flatnonzero(repeated_windows(data, (np.cumsum(sizes) - sizes)[row] + shift, docs[row], least))
        row, shift = row[found], shift[found]
        new = np.ones(len(found), bool)
        new[1:] = (row[1:] != row[:-1]) | (shift[1:] != shift[:-1] + 1)
        first, last = np.flatnonzero(new), np.append(np.flatnonzero(new)[1:], len(found)) - 1
        last = last[: len(first)]
        row = row[first]
        return pd.DataFrame({
            "bucket": buckets[row], "doc_id": docs[row], "start": starts[row] + shift[first], "end": starts[row] + shift[last] + least,
        })

    asked = texts.groupBy("bucket").applyInPandas(ask, "part int, bucket int, hashes binary, counts binary")
    answers = stage(asked.groupBy("part").applyInPandas(answer, "bucket int, often binary, common binary"), "anchors")
    sent = texts.groupBy("bucket").cogroup(answers.groupBy("bucket")).applyInPandas(
        send, "part int, bucket int, data binary, sizes binary, docs binary, starts binary"
    )
    spans = sent.groupBy("part").applyInPandas(match, "bucket int, doc_id long, start long, end long")
    common = answers.where(F.length("common") > 0).select("bucket", "common")
    if common.isEmpty():
        return spans
    held = texts.join(common.select("bucket").distinct(), "bucket", "left_semi")
    strings = held.groupBy("bucket").cogroup(common.groupBy("bucket")).applyInPandas(reduce, "x long, y long, doc_id long, bucket int")
    strings = stage(strings, "common-strings")
    smallest = strings.groupBy("x", "y").agg(F.min("doc_id").alias("smallest"))
    back = strings.join(smallest, ["x", "y"]).select("bucket", "x", "y", F.col("smallest").alias("doc_id"), F.lit(None).cast("binary").alias("common"))
    none = F.lit(0).cast("long")
    back = back.unionAll(common.select("bucket", none.alias("x"), none.alias("y"), none.alias("doc_id"), "common"))
    return spans.unionAll(held.groupBy("bucket").cogroup(back.groupBy("bucket")).applyInPandas(mark, "bucket int, doc_id long, start long, end long"))


def _cut(rows: pd.DataFrame, spans: pd.DataFrame) -> pd.DataFrame:
    """Texts without the bytes of their spans."""
    own = {i: x[["start", "end"]].to_numpy() for i, x in spans.sort_values("start").groupby("doc_id")}
    out = []
    for doc_id, text in zip(rows["doc_id"], rows["text"], strict=True):
        data, kept, at, runs = text.encode("utf-8", "surrogatepass"), [], 0, 0
        for start, end in own.get(doc_id, ()):
            if start > at or not runs:
                runs += 1
                kept.append(data[at:start])
            at = max(at, int(end))
        kept = b"".join([*kept, data[at:]])
        out.append((doc_id, len(data), len(data) - len(kept), runs, kept))
    return pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, least: int = 50) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for every row of
    ``docs(doc_id, text)``: bytes before, bytes removed, the maximal runs they
    form, and the UTF-8 bytes that stay, which may begin or end inside a
    character. ``doc_id`` must be unique.

    A null text is empty. Of equal texts only the first is searched; the rest
    go whole if they have ``least`` bytes. Texts lie in a table bucketed by
    document, so that later steps read them where they are.
    """
    if least < ANCHOR + 1:
        raise ValueError(f"repeats must have more than {ANCHOR} bytes")
    spark = docs.sparkSession
    filled = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    hashed = stage(filled.select("doc_id", F.octet_length("text").cast("long").alias("n"), F.unhex(F.md5("text")).alias("h")), "text-hashes")
    first = hashed.where(F.col("n") >= least).groupBy("h").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("c")).where("c > 1")
    copies = stage(hashed.join(first, "h").where("doc_id <> first").select("doc_id", "n"), "copies")
    total = hashed.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    buckets, parts = max(1, -(-total // BUCKET_BYTES)), max(1, -(-total // PART_BYTES))

    name = f"texts_{uuid.uuid4().hex}"
    single = filled.join(copies, "doc_id", "left_anti").withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).cast("int"))
    writer = single.repartition(buckets, "bucket").write.bucketBy(buckets, "bucket").option("compression", "zstd")
    writer.option("path", scratch_path(spark, "texts")).saveAsTable(name)
    texts = spark.table(name)
    spans = stage(repeated_spans(texts, parts, least), "spans")
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    cut = texts.groupBy("bucket").cogroup(spans.groupBy("bucket")).applyInPandas(_cut, schema)
    whole = copies.select("doc_id", F.col("n").alias("n_bytes"), F.col("n").alias("n_removed"), F.lit(1).cast("long").alias("n_spans"), F.lit(b"").alias("kept"))
    return cut.unionAll(whole)


def repeated_passages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per document what the removal of repeated 50-byte strings takes, and the SHA-256 of the rest."""
    done = remove_repeats(read_documents(spark, table_dir, "doc_id", "text"))
    return done.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
