"""Line dedup on odd rows and against a plain version. All texts are made up."""

from __future__ import annotations

import random
from collections import defaultdict

from larder.llm import lines

SPACES = " \t\n\x0b\x0c\r"
COLUMNS = "doc_id long, text string, dropped string, version int, row int"


def key(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACES))


def plain(rows):
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(doc_id)
    lost = {k: max(d for d in ids if d is not None) for k, ids in holders.items() if len(ids) >= 5}
    keep = lambda doc_id, line: doc_id is None or lost.get(key(line), doc_id) == doc_id
    return [(i, t if t is None else "\n".join(x for x in t.split("\n") if keep(i, x))) for i, t in rows]


def test_repeated_and_missing_ids_and_clashing_names(spark):
    rng = random.Random(3)
    pool = [f"This is line {i}, which a number of documents here have in common é" for i in range(12)]
    own = lambda i: f"Nobody but text number {i} has this line of more than forty letters."
    rows = []
    for i in range(60):
        body = [rng.choice([str.upper, str.title, lambda x: f" \t{x}\r"])(rng.choice(pool)) for _ in range(rng.randrange(4))]
        rows.append((rng.choice([None, *range(25)]), "\n".join([own(i), *body, "short", ""])))
    rows += [rows[0], (3, None), (3, ""), (None, None)]
    docs = spark.createDataFrame([(*r, "own", 7, 8) for r in rows], COLUMNS)
    done = lines.drop_shared_lines(docs).collect()
    order = lambda pair: (str(pair[0]), str(pair[1]))
    assert sorted(((r["doc_id"], r["text"]) for r in done), key=order) == sorted(plain(rows), key=order)
    assert {(r["dropped"], r["version"], r["row"]) for r in done} == {("own", 7, 8)}
    assert sum(r["n_dropped"] for r in done) > 20
