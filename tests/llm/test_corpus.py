"""Corpus operators against brute force, round trips and held-out accuracy.

All texts here are made up for the tests, credentials included.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from larder.llm import embeddings, language, lines, order_minhash, packing, pieces, quality, ranges, repeats, secrets, tokens
from larder.llm.cuckoo import CuckooFilter

DOCS = "doc_id long, text string, lang string, source string, n_chars int"


def sentence(rng: random.Random, n: int, words: str = "red green blue fish bird tree stone river cloud lamp") -> str:
    return " ".join(rng.choice(words.split()) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: null, empty, blank, copies, near copies, shared lines, one long text."""
    rng = random.Random(4)
    shared = "This line stands in very many of the documents here."
    base = sentence(rng, 200)
    texts = [None, "", "   ", "\n\n", base, base, base.replace(base.split()[50], "changed", 1), sentence(rng, 20_000), "é😀 " * 60]
    texts += [sentence(rng, 80) + ("\n" + shared + " " * (i % 2) if i % 2 else "\n" + shared.upper()) for i in range(12)]
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else "web", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def texts_of(df):
    return {r["doc_id"]: r["text"] or "" for r in df.collect()}


def test_quality_counts(docs):
    got = {r["doc_id"]: r for r in quality.score_quality(docs).collect()}
    assert len(got) == docs.count()
    for i, text in texts_of(docs).items():
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        n = Counter(zip(w, w[1:], w[2:]))
        repeated = {j for k in range(len(w) - 2) if n[tuple(w[k : k + 3])] > 1 for j in (k, k + 1, k + 2)}
        assert (got[i]["n_words"], got[i]["n_repeat_words"]) == (len(w), len(repeated))
        assert got[i]["base_failed"] == (len(w) < 50 or 100 * len(repeated) > 50 * len(w))


def test_quality_rejects_the_outlier(spark):
    rng = random.Random(2)
    rows = [(i, sentence(rng, 100), "en", "web", 0) for i in range(300)] + [(300, sentence(rng, 100).replace(" ", "### "), "en", "web", 0)]
    kept = {r["doc_id"]: r["kept"] for r in quality.score_quality(spark.createDataFrame(rows, DOCS)).collect()}
    assert [i for i, k in kept.items() if not k] == [300]


def test_secrets(spark):
    key = "AKIA" + "Q7" * 8
    weak = "wJalrXUtnFEMI7K7MDENGbPxRfiCYEXAMPLEKEY1"
    texts = [f"é {key} then {weak} at https://db.example.com/x", f"only {weak}", "Api_Key = 'abcdefghijkl' pass", "token: short", None, "0123456789abcdef"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in secrets.scan_secrets(df.unionAll(df.where("doc_id = 2"))).collect()}
    a, b = 2 + len(key), 2 + len(key) + 6
    assert got[0]["spans"].split(",")[:2] == [f"access:2:{a}", f"key:{b}:{b + len(weak)}"] and got[0]["n_linked"] == 2
    assert got[1]["spans"] == got[3]["spans"] == got[4]["spans"] == ""
    assert got[2]["spans"] == "assign:0:23" and got[5]["spans"] == "hex:0:16"
    assert got[0]["base_sha256"] == hashlib.sha256(f"access:2:{a}".encode()).hexdigest()


def test_a_long_session_token_beside_an_access_key(spark):
    """The credentials are made up for the test."""
    key, token = "AKIA" + "Q7" * 8, "Fw0GzX9/" * 50 + "=="
    df = spark.createDataFrame([(0, f"{key} {token}"), (1, token)], "doc_id long, text string")
    got = {r["doc_id"]: r["spans"] for r in secrets.scan_secrets(df).collect()}
    assert got == {0: f"access:0:{len(key)},key:{len(key) + 1}:{len(key) + 1 + len(token)}", 1: ""}


def test_cuckoo_filter_deletes():
    h = np.random.default_rng(1).integers(1 << 62, size=20_000).astype(np.uint64)
    f = CuckooFilter.build(h[:10_000])
    assert f.contains(h[:10_000]).all() and f.contains(h[10_000:]).mean() < 0.01
    f.remove(h[:5_000])
    assert f.contains(h[5_000:10_000]).all() and f.contains(h[:5_000]).mean() < 0.01


def test_shared_lines_and_undo(spark, docs):
    done = {r["doc_id"]: r for r in lines.drop_shared_lines(docs).collect()}
    assert {i for i, r in done.items() if r["n_dropped"]} == set(range(9, 20))
    assert done[20]["text"] == texts_of(docs)[20]
    refs = lines.line_references(docs)
    fewer = lines.delete_documents(refs, spark.range(9, 18).withColumnRenamed("id", "doc_id"))
    again = lines.add_documents(fewer, docs.where("doc_id between 9 and 17"))
    assert [lines.shared_lines(x).count() for x in (refs, fewer, again)] == [1, 0, 1]


def test_near_duplicates(docs):
    got = {r["doc_id"]: r["class_id"] for r in order_minhash.near_duplicate_classes(docs).collect()}
    assert got[4] == got[5] == got[6] == 4 and got[0] == got[1] == 0
    assert len({got[i] for i in range(7, 21)}) == 14


def test_near_duplicates_in_one_large_bucket(spark):
    """Texts that share most of their words, but few of them enough: every class
    equals the one found by comparing all pairs."""
    rng = random.Random(9)
    shared = [f"w{i}" for i in range(150)]
    texts = [shared + [f"x{rng.randrange(10**6)}" for _ in range(rng.randrange(5, 60))] for _ in range(60)]
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: r["class_id"] for r in order_minhash.near_duplicate_classes(df, near=2).collect()}
    shingles = [np.array([hash(tuple(t[k : k + 5])) for k in range(len(t) - 4)]) for t in texts]
    want = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if want[i] != want[j] and order_minhash.same_text(shingles[i], shingles[j], 0.8):
                low, high = sorted((want[i], want[j]))
                want = [low if c == high else c for c in want]
    assert [got[i] for i in range(len(texts))] == want


def test_near_duplicates_in_a_large_family(spark, monkeypatch):
    """Many different texts on one template: each pair of near-duplicates among them is found, and nothing else."""
    monkeypatch.setattr(order_minhash, "BLOCK", 50)
    shared, texts = [f"w{i}" for i in range(150)], []
    for k in range(300):
        own = [f"x{k}y{i}" for i in range(21)]
        texts += [shared + own + [f"{side}{k}y{i}" for i in range(19)] for side in "ab"]
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: r["class_id"] for r in order_minhash.near_duplicate_classes(df, near=2).collect()}
    assert got == {i: i - i % 2 for i in range(len(texts))}


def test_pairs_of_a_bucket(spark):
    """A small bucket is compared in full; a large one gives at most a pair for each member."""
    small, large = [(i, 0, 7, i) for i in range(9)], [(i, 0, 8, i) for i in range(100, 300)]
    for rows, pairs in ((small, 36), (large, 199), (small + large, 235)):
        members = spark.createDataFrame(rows, "_id long, band int, bucket long, component long")
        assert order_minhash._more_pairs(members, 8).count() == pairs


def test_near_duplicates_of_a_few_words(spark):
    """Texts of 8 to 12 words, and each without its first or last word, against all pairs."""
    rng, texts = random.Random(5), []
    for i in range(200):
        text = sentence(rng, 8 + i % 5).split()
        texts += [text, text[1:] if i % 2 else text[:-1]]
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: r["class_id"] for r in order_minhash.near_duplicate_classes(df).collect()}
    shingles = [np.array([hash(tuple(t[k : k + 5])) for k in range(len(t) - 4)]) for t in texts]
    links = [(i, j) for j in range(len(texts)) for i in range(j) if order_minhash.same_text(shingles[i], shingles[j], 0.8)]
    want = {i: i for i in range(len(texts))} | {j: i for i, j in links}
    assert len(links) == 160 and got == want


def test_packing_keeps_every_token_within_the_budget(docs):
    rows = packing.pack_sequences(docs, packing.word_count(docs["text"]), buckets=4, context=512, batch_tokens=2048, block=7).collect()
    total, batches = Counter(), Counter()
    for r in rows:
        total[r["doc_id"]] += r["n_tokens"]
        if r["bucket"]:
            assert r["n_tokens"] <= r["bucket"]
            batches[r["batch_id"]] += r["bucket"]
    assert total == {i: len(t.split()) for i, t in texts_of(docs).items()} and max(batches.values()) <= 2048


@pytest.mark.parametrize("common", [10_000, 3])
def test_repeated_passages(docs, monkeypatch, common):
    """Also with anchors that count as common from four occurrences on."""
    monkeypatch.setattr(repeats, "COMMON", common)
    first, least = {}, 50
    got = {r["doc_id"]: r for r in repeats.remove_repeats(docs).collect()}
    for i, text in sorted(texts_of(docs).items()):
        data = text.encode()
        gone = set()
        for k in range(len(data) - least + 1):
            if first.setdefault(data[k : k + least], i) < i:
                gone.update(range(k, k + least))
        assert bytes(got[i]["kept"]) == bytes(c for k, c in enumerate(data) if k not in gone)
        assert got[i]["n_spans"] == sum(k - 1 not in gone for k in gone)


def test_a_run_of_one_character_does_not_fill_one_part(spark, monkeypatch):
    sort = repeats.repeated_windows

    def limited(data, starts, docs, least):
        assert len(starts) < 30_000
        return sort(data, starts, docs, least)

    monkeypatch.setattr(repeats, "repeated_windows", limited)
    texts = spark.createDataFrame([(i, 0, "-" * 20_000 + str(i)) for i in range(3)], "doc_id long, bucket int, text string")
    spans = repeats.repeated_spans(texts, 1, 50).collect()
    assert {(r["doc_id"], r["start"], r["end"]) for r in spans} == {(1, 0, 20_000), (2, 0, 20_000)}


def test_range_coding_round_trip_and_damage():
    ids = np.minimum(np.random.default_rng(1).zipf(1.3, size=1_200_000), 5000).astype(np.uint32)
    for part in (ids[:0], ids[:1], ids[:1025], ids):
        model = ranges.Model(np.bincount(part, minlength=1))
        block = ranges.encode(part, model)
        assert (ranges.decode(block, model) == part).all()
    start = ranges.STRIDE * ranges.LANES
    assert (ranges.decode(block, model, 1, 2) == ids[start : 2 * start]).all()
    with pytest.raises(ValueError):
        ranges.decode(block[:-1] + bytes([block[-1] ^ 1]), model)


def test_token_store(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens.write_tokens(docs, str(tmp_path), path, end_id=2, block=500)
    plain, start = Tokenizer.from_file(path), 0
    got = {r["doc_id"]: r for r in tokens.token_digests(spark, str(tmp_path)).collect()}
    for i, text in sorted(texts_of(docs).items()):
        ids = [*plain.encode(text, add_special_tokens=False).ids, 2]
        assert tuple(got[i]) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_pieces_equal_the_library():
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coder, library = pieces.PieceCoder(path), SentencePieceProcessor(model_file=path)
    texts = ["", " ", "  two  spaces ", "日本語 тест 😀\n\ttabs", "<s> <0x41>", "é" * 50, sentence(random.Random(1), 500)]
    for text, ids in zip(texts, coder.encode(texts), strict=True):
        assert ids.tolist() == library.encode(text) and coder.decode(ids) == text


def test_pairs_of_pieces_are_judged_together_as_merging_does():
    coder = pieces.PieceCoder(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))

    def merged(parts: list[str]) -> list[str]:
        while True:
            best = max(((coder.score[a + b], -k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in coder.score), default=None)
            if best is None:
                return parts
            parts = parts[: -best[1]] + [parts[-best[1]] + parts[1 - best[1]]] + parts[2 - best[1] :]

    rng = np.random.default_rng(2)
    names = sorted(coder.names)
    left, right = (np.concatenate([rng.choice(names[:400], 1500), rng.choice(names, 1500)]) for _ in range(2))
    left[:20] = -1
    want = [merged([*coder.names.get(a, ""), *coder.names[b]]) == [coder.names[x] for x in (a, b) if x >= 0] for a, b in zip(left.tolist(), right.tolist(), strict=True)]
    assert 0 < sum(want) < len(want)
    for _ in range(2):  # the second time from memory
        assert coder._good(left, right).tolist() == want


def test_languages_held_out(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = language.document_languages(spark, sf001).join(docs, "doc_id").where("held_out").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.95
    odd = spark.createDataFrame([(1, None), (2, "123 !")], "doc_id long, text string")
    assert {r["lang_pred"] for r in language.identify_languages(odd, {"en": np.array([1, 2])}).collect()} == {"und"}


@pytest.mark.parametrize("region", [30, 8192])
def test_vectors(spark, region):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 16))
    data = np.concatenate([base, base[:20] + 0.1 * rng.normal(size=(20, 16)), base[:5], base[:1]])
    rows = [(i, [float(x) for x in v], i % 2 if i < 40 else (i - 40) % 2) for i, v in enumerate(data)]
    rows += [(100, None, 1), (101, [0.0] * 16, 1), (102, [float("nan")] * 16, 1), (103, rows[0][1], None)]
    out, _ = embeddings.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), region=region)
    got = {r["vec_id"]: r["n_links"] for r in out.collect()}
    unit = np.array([r[1] for r in rows[:66]], np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows[:66]])
    links = ((unit @ unit.T >= 0.93) & (labels[:, None] == labels)).sum(1) - 1
    assert [got[i] for i in range(66)] == links.tolist() and all(got[i] == 0 for i in range(100, 104))


def test_pipeline_and_empty_tables(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/a/documents.parquet")
    docs.limit(0).write.parquet(f"{tmp_path}/b/documents.parquet")
    kept = {r["doc_id"] for r in corpus_pipeline.run(spark, f"{tmp_path}/a").collect()}
    assert kept == {4, 7, *range(9, 21)}
    assert corpus_pipeline.run(spark, f"{tmp_path}/b").count() == 0
    none = docs.limit(0)
    assert repeats.remove_repeats(none).count() == 0
    assert pieces.encode_pieces(none, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).count() == 0
