"""Token ids of a corpus in a compact store.

The store is a folder with two Parquet tables. ``blocks`` holds range-coded
blocks of about a million ids, in the order of the documents: the ids and
lengths of the documents in each, and the coded ids. ``frequencies`` is the
table they share. A block needs nothing but that table, so any task can decode
any block, and any storage that Spark reads will do.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.ranges import Model, decode, encode
from larder.llm.staging import read_documents, stage
from larder.session import scratch_path

#: Ids in a block, and bytes of text encoded at once.
BLOCK_TOKENS, SLICE = 1_000_000, 16 << 20
_BLOCK = "first_id long, doc_ids array<long>, lengths array<int>, n_tokens long"
BLOCK_SCHEMA = pa.schema({
    "first_id": pa.int64(), "doc_ids": pa.list_(pa.int64()), "lengths": pa.list_(pa.int32()), "n_tokens": pa.int64(), "data": pa.binary(),
})


#: Letters and numbers up to U+017F, where most words of the Latin script stay.
LETTER, NUMBER = "a-zªµºÀ-ÖØ-öø-ſ", "0-9²³¹¼-¾"
#: What the tokenizer cuts such a lower-case word into before merging.
PARTS = re.compile(f"'(?:s|t|re|ve|m|ll|d)|[{LETTER}]+|[{NUMBER}]|[^ \t\n\r\f\v\x85\xa0{LETTER}{NUMBER}]+")
#: The character that stands for each byte in a byte-level vocabulary: printable
#: ones stand for themselves, the others follow from 256 on.
PLAIN = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARS = {b: 256 + n for n, b in enumerate(b for b in range(256) if b not in PLAIN)}


class WordEncoder(dict):
    """Encodes texts a word at a time; maps each word met to the bytes of its ids.

    It gives the ids that the tokenizer gives for the whole text: white space
    separates words there whatever stands around it. Texts that spell a
    special token go to the tokenizer whole.
    """

    #: Words remembered from one slice of text to the next, beyond which it starts
    #: anew, and the characters of the longest. Together they bound the memory.
    MOST, LONGEST = 1_000_000, 64

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, word: str) -> bytes:
        """Learn a word. The parts of Latin words go straight to the merges;
        anything else goes through the whole tokenizer."""
        if word and max(word) > "ſ":
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        else:
            parts = PARTS.findall(word.lower())
            if len(parts) > 1 or parts and parts[0] != word:
                return self._remember(word, b"".join([self[part] for part in parts]))
            ids = [token.id for part in parts for token in self.model.tokenize(part.encode().decode("latin-1").translate(BYTE_CHARS))]
        return self._remember(word, struct.pack(f"<{len(ids)}I", *ids))

    def _remember(self, word: str, ids: bytes) -> bytes:
        if len(word) <= self.LONGEST:
            self[word] = ids
        return ids

    def encode(self, texts: pa.Array) -> list[memoryview]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if len(self) > self.MOST:
            self.clear()
        words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        known = pa.array(map(self.__getitem__, coded.dictionary.to_pylist()), pa.large_binary())
        ids = known.take(coded.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int64)[words.offsets.to_numpy() - words.offsets[0].as_py()] if len(ids) else np.zeros(len(texts) + 1, int)
        data = memoryview(ids.buffers()[2] or b"")
        out = [data[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
        special = reduce(pc.or_, [pc.match_substring(texts, s) for s in self.special], pa.array(np.zeros(len(texts), bool)))
        for i in np.flatnonzero(special.to_numpy(zero_copy_only=False)).tolist():
            whole = self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids
            out[i] = memoryview(struct.pack(f"<{len(whole)}I", *whole))
        return out


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this worker process, so that tasks go on with known words."""
    return WordEncoder(path)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``SLICE`` bytes of text, since
    the words of a text take many times its size."""
    for batch in batches:
        rows = max(1, batch.num_rows * SLICE // max(1, batch.column("text").nbytes))
        yield from (batch.slice(i, rows) for i in range(0, batch.num_rows, rows))


def _token_blocks(path: str, end_id: int, block: int):
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(path), end_id.to_bytes(4, "little")
        docs: list[int] = []
        parts: list[bytes] = []

        def close() -> pa.RecordBatch:
            lengths = [len(p) // 4 for p in parts]
            row = {"first_id": docs[0], "doc_ids": list(docs), "lengths": lengths, "n_tokens": sum(lengths), "data": b"".join(parts)}
            docs.clear()
            parts.clear()
            return pa.RecordBatch.from_pylist([row], BLOCK_SCHEMA)

        size = 0
        for batch in _slices(batches):
            ids = encoder.encode(batch.column("text"))
            for doc_id, coded in zip(batch.column("doc_id").to_pylist(), ids, strict=True):
                docs.append(doc_id)
                parts.append(bytes(coded) + end)
                size += len(parts[-1]) // 4
                if size >= block:
                    yield close()
                    size = 0
        if docs:
            yield close()

    return tokenize


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int, block: int = BLOCK_TOKENS) -> None:
    """Encode ``docs(doc_id, text)`` with the tokenizer file and write the store in
    ascending ``doc_id``. A null text is an empty one; each document ends with ``end_id``."""
    ordered = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    raw = stage(ordered.mapInArrow(_token_blocks(tokenizer, end_id, block), f"{_BLOCK}, data binary"), "raw-tokens")

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(0, np.int64)
        for frame in frames:
            for data in frame["data"]:
                new = np.bincount(np.frombuffer(data, "<u4"))
                total = np.pad(total, (0, max(0, len(new) - len(total))))
                total[: len(new)] += new
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"id": seen, "n": total[seen]})

    counts = raw.select("data").mapInPandas(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    counts.coalesce(1).write.parquet(f"{folder}/frequencies")  # at most one row for each id of the vocabulary
    model = read_model(docs.sparkSession, folder)

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(data=[encode(np.frombuffer(x, "<u4"), model) for x in frame["data"]])

    raw.mapInPandas(pack, f"{_BLOCK}, data binary").write.parquet(f"{folder}/blocks")


def read_model(spark: SparkSession, folder: str) -> Model:
    """The shared frequencies of a store, as large as the vocabulary."""
    rows = spark.read.parquet(f"{folder}/frequencies").toPandas()
    counts = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 1, np.int64)
    counts[rows["id"]] = rows["n"]
    return Model(counts)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of a store: ``doc_id``, ``start`` (ids before it in the
    store), ``n_tokens`` and ``ids_crc32``, from the decoded blocks."""
    model = read_model(spark, folder)
    blocks = spark.read.parquet(f"{folder}/blocks")
    before = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)  # one short row for a million ids
    starts = blocks.select("first_id", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("base"))

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                data = memoryview(decode(row.data, model).astype("<u4").tobytes())
                ends = np.cumsum(row.lengths, dtype=np.int64)
                starts = ends - row.lengths
                sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(starts, ends, strict=True)]
                yield pd.DataFrame({
                    "first_id": row.first_id, "doc_id": row.doc_ids, "at": starts, "n_tokens": row.lengths, "ids_crc32": sums,
                })

    rows = blocks.mapInPandas(read, "first_id long, doc_id long, at long, n_tokens long, ids_crc32 long")
    return rows.join(starts, "first_id").select("doc_id", (F.col("base") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def token_store(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write the ids of every document to a new store and read them back."""
    folder = scratch_path(spark, "token-store")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_tokens(read_documents(spark, table_dir, "doc_id", "text"), folder, tokenizer, end_id=2)
    return token_digests(spark, folder)
