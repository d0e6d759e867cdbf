"""Near-duplicate vectors by search on a pruned neighbour graph.

Vectors are compared within their label. Equal ones are one vector with a
weight. A large label is cut into regions, each vector living in the one whose
centre is nearest. It looks for partners in the few regions nearest to it: how
many is measured on sampled vectors, whose partners are found by comparing them
with the whole label. A region builds a graph over its vectors, searches it,
compares a sample of the searches with all its vectors, and searches wider until
enough is found. Links are verified in double precision.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.operators.components import connected_components
from larder.llm.graph_index import BLOCK, NeighbourGraph
from larder.llm.staging import stage
from larder.sources.tables import table_path

#: Vectors of a region, about, and bytes of vectors that one task looks up.
REGION, TASK_BYTES = 8_192, 128 << 20
#: Sampled vectors compared with a whole region or label, the share of their
#: links that must be found, and the vectors that a search follows at first.
AUDIT, RECALL, BEAM = 256, 0.995, 4
_LINKS = "vec long, root long, links long, audited long, recalled long"


def _matrix(vectors: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Vectors in double precision, scaled to length 1, and the same as floats."""
    full = np.stack(vectors.to_numpy()).astype(np.float64)
    full /= np.abs(full).max(1, keepdims=True)
    full /= np.sqrt((full * full).sum(1, keepdims=True))
    return full, full.astype(np.float32)


def _join_sets(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Unite the sets of each pair; a set's root is its smallest member."""
    while len(a):
        low, high = np.minimum(parent[a], parent[b]), np.maximum(parent[a], parent[b])
        differ = low != high
        a, b, low, high = a[differ], b[differ], low[differ], high[differ]
        np.minimum.at(parent, high, low)
        while (parent != parent[parent]).any():
            parent[:] = parent[parent]


def link_region(own: pd.DataFrame, asking: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links of the vectors ``asking`` to those of a region, ``own``: per asking
    vector the weight it links with, and the root of its set of linked vectors."""
    if not len(own) or not len(asking):
        return pd.DataFrame({c: pd.Series(dtype="int64") for c in ("vec", "root", "links", "audited", "recalled")})
    full, unit = _matrix(own["embedding"])
    graph = NeighbourGraph(unit)
    ids, weights = own["vec"].to_numpy(), own["weight"].to_numpy()
    everyone = np.unique(np.concatenate([ids, asking["vec"]]))
    place, parent = np.searchsorted(everyone, ids), np.arange(len(everyone))
    wanted, wanted_unit = _matrix(asking["embedding"])
    asker, names = np.searchsorted(everyone, asking["vec"]), asking["vec"].to_numpy()

    sample = np.random.default_rng(11).choice(len(wanted), min(AUDIT, len(wanted)), replace=False)
    truth = (wanted[sample] @ full.T >= least) & (names[sample, None] != ids)
    beam = BEAM
    while True:
        q, v = graph.within(wanted_unit[sample], least - 1e-5, beam)
        recalled = truth[q, v].sum()
        if recalled >= RECALL * truth.sum() or beam >= len(own):
            break
        beam *= 2

    links = np.zeros(len(wanted), np.int64)
    for begin in range(0, len(wanted), BLOCK):
        q, v = graph.within(wanted_unit[begin : begin + BLOCK], least - 1e-5, beam)
        q += begin
        exact = np.concatenate([
            np.einsum("ij,ij->i", wanted[q[i : i + 65536]], full[v[i : i + 65536]]) >= least for i in range(0, len(q), 65536)
        ] or [np.zeros(0, bool)])
        exact &= names[q] != ids[v]
        q, v = q[exact], v[exact]
        np.add.at(links, q, weights[v])
        _join_sets(parent, asker[q], place[v])
    out = pd.DataFrame({"vec": names, "root": everyone[parent[asker]], "links": links, "audited": 0, "recalled": 0})
    out.loc[0, ["audited", "recalled"]] = [int(truth.sum()), int(recalled)]
    # Region members that nobody of this task asked for still belong to a set.
    silent = np.setdiff1d(place, asker)
    return pd.concat([out, pd.DataFrame({"vec": everyone[silent], "root": everyone[parent[silent]], "links": 0, "audited": 0, "recalled": 0})])


def _rank_counts(least: float):
    """For a part of a label and its guides, the centres and the sampled vectors:
    how many links of each sample lead into its nearest region, the next, ..."""

    def count(rows: pd.DataFrame, guides: pd.DataFrame) -> pd.DataFrame:
        centres, asking = guides[guides["centre"]].sort_values("guide"), guides[~guides["centre"]]
        if not len(rows) or not len(asking):
            return pd.DataFrame({"space": [], "guide": [], "rank": [], "links": []})
        middle, (wanted, unit) = _matrix(centres["middle"])[1], _matrix(asking["middle"])
        ranks = np.argsort(np.argsort(-(unit @ middle.T), axis=1, kind="stable"), axis=1)
        total = np.zeros(ranks.shape, np.int64)
        for begin in range(0, len(rows), 4096):
            part = rows.iloc[begin : begin + 4096]
            full, short = _matrix(part["embedding"])
            linked = (wanted @ full.T >= least) & (asking["guide"].to_numpy()[:, None] != part["vec"].to_numpy())
            q, v = np.nonzero(linked)
            np.add.at(total, (q, ranks[q, (short @ middle.T).argmax(1)[v]]), 1)
        q, rank = np.nonzero(total)
        return pd.DataFrame({"space": rows["space"].iloc[0], "guide": asking["guide"].to_numpy()[q], "rank": rank, "links": total[q, rank]})

    return count


def _place(rows: pd.DataFrame, centres: pd.DataFrame) -> pd.DataFrame:
    """The nearest regions of each vector, as many as its label needs."""
    out = [pd.DataFrame({"vec": [], "region": [], "home": []})]
    if len(rows):
        centres = centres.sort_values("guide")
        names, middle = centres["guide"].to_numpy(), _matrix(centres["middle"])[1]
        width = min(int(centres["width"].iloc[0]), len(names))
        for begin in range(0, len(rows), 4096):
            part = rows.iloc[begin : begin + 4096]
            near = np.argsort(-(_matrix(part["embedding"])[1] @ middle.T), axis=1, kind="stable")[:, :width]
            home = np.tile(np.arange(width) == 0, len(part))
            out.append(pd.DataFrame({"vec": np.repeat(part["vec"].to_numpy(), width), "region": names[near].ravel(), "home": home}))
    return pd.concat(out[1:] or out)


def _deal(vectors: DataFrame, least: float, region: int) -> tuple[DataFrame, DataFrame]:
    """``vectors(space, vec, weight, embedding)`` with the region each lives in, and
    the regions each must be looked up in.

    Centres are vectors picked by hash, one for ``region`` vectors.
    """
    sizes = vectors.groupBy("space").agg(
        F.count(F.lit(1)).alias("n"), F.min("vec").alias("one"), F.ceil(F.sum(8 * F.size("embedding")) / TASK_BYTES).cast("int").alias("blocks")
    )
    known = vectors.select("space", "vec", "embedding").join(sizes, "space")
    blocked = known.select("space", "vec", "embedding", F.pmod(F.xxhash64("vec", F.lit(1)), "blocks").cast("int").alias("block"))

    def guides(picked: Column, centre: bool) -> DataFrame:
        return known.where(picked).select(
            F.col("space").alias("in_space"), F.col("vec").alias("guide"), F.col("embedding").alias("middle"), F.lit(centre).alias("centre"),
            F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("in_block"),
        )

    share = lambda seed: F.pmod(F.xxhash64("vec", F.lit(seed)), F.col("n"))
    centres = stage(guides((share(2) < F.floor(F.col("n") / region)) | (F.col("vec") == F.col("one")), True), "centres")
    both = centres.unionAll(guides(share(3) < AUDIT, False))
    ranks = blocked.groupBy("space", "block").cogroup(both.groupBy("in_space", "in_block")).applyInPandas(
        _rank_counts(least), "space long, guide long, rank long, links long"
    )
    # Every sampled vector has the same say, however large its group is.
    say = 1_000_000 * F.col("links") / F.sum("links").over(Window.partitionBy("space", "guide"))
    widths = ranks.select("space", "rank", F.ceil(say).alias("say")).groupBy("space").agg(
        (F.ceil(F.percentile("rank", RECALL, F.col("say"))) + 1).alias("width")
    )
    centres = centres.join(widths.withColumnRenamed("space", "in_space"), "in_space", "left").fillna(1, "width")
    placed = blocked.groupBy("space", "block").cogroup(centres.groupBy("in_space", "in_block")).applyInPandas(
        _place, "vec long, region long, home boolean"
    )
    placed = stage(placed, "regions")
    return vectors.join(placed.where("home"), "vec"), vectors.join(placed, "vec")


def link_vectors(vectors: DataFrame, least: float = 0.93, region: int = REGION) -> tuple[DataFrame, DataFrame]:
    """``(vec_id, n_links, component_id, kept)`` for each row of ``vectors(vec_id,
    embedding, label)``, and the audit ``(audited, recalled)``: links that a full
    comparison of sampled vectors with their region finds, and how many of them
    the search found. Each vector counts the links that it finds itself.

    Vectors link when their labels are equal and their cosine is at least
    ``least``. Without a label, or null, zero, or with a component that is null
    or not finite, a vector links with nothing and stays. Vectors of different
    lengths do not link. ``vec_id`` must be unique.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    space = F.struct("label", F.size("embedding").alias("size"))
    rows = vectors.where(usable).select("vec_id", "embedding", F.xxhash64(space).alias("space"))
    same = stage(rows.groupBy("space", "embedding").agg(F.min("vec_id").alias("vec"), F.count(F.lit(1)).alias("weight")), "distinct-vectors")
    own, asking = _deal(same, least, region)
    visits = asking.groupBy("region").agg(F.ceil(F.sum(8 * F.size("embedding")) / TASK_BYTES).cast("int").alias("tasks"))
    visits = stage(visits, "visits")
    asking = asking.join(visits, "region").withColumn("task", F.pmod(F.xxhash64("vec", F.lit(4)), "tasks").cast("int")).drop("tasks")
    copies = own.join(visits, "region").select(
        F.col("region").alias("home"), F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)).alias("home_task"),
        F.col("vec").alias("own"), F.col("weight").alias("weight_of"), F.col("embedding").alias("vector"),
    )

    def search(visitors: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        return link_region(members.rename(columns={"own": "vec", "weight_of": "weight", "vector": "embedding"}), visitors, least)

    found = asking.groupBy("region", "task").cogroup(copies.groupBy("home", "home_task")).applyInPandas(search, _LINKS)
    found = stage(found, "vector-links")
    components = connected_components(found.select(F.col("vec").alias("a"), F.col("root").alias("b")))
    totals = found.groupBy("vec").agg(F.sum("links").alias("links")).join(same.select("vec", "weight", "space", "embedding"), "vec")
    totals = totals.join(components.withColumnRenamed("node", "vec"), "vec", "left").select(
        "space", "embedding", (F.col("links") + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "vec").alias("component_id")
    )
    linked = rows.join(totals, ["space", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = vectors.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    out = linked.unionAll(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
    return out, found.agg(F.sum("audited").alias("audited"), F.sum("recalled").alias("recalled"))


def near_vectors(spark: SparkSession, table_dir: str) -> DataFrame:
    """The links and the group of every embedding."""
    return link_vectors(spark.read.parquet(table_path(table_dir, "embeddings")).select("vec_id", "embedding", "label"))[0]
