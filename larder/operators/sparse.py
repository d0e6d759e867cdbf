"""Sparse matrix products over coordinate tables.

The left matrix is ``(i, j, v)`` and the right one ``(j, k, v)``, where ``j``
is the shared middle key. A product pairs every left entry with every right
entry of equal ``j``; its work is the sum over ``j`` of left times right
entries, so a few hot middle keys can dominate it.

Hot keys are spread over a grid of tasks: a key with ``P`` pairs gets about
``P / pairs_per_task`` cells, the left rows are hashed to one grid row and
replicated along it, the right rows hashed to one grid column and
replicated down it, and each pair meets in exactly one cell. The grid is
shaped by the two sides' sizes so the replication stays small. Keys below
the threshold keep a single cell and are joined as usual. Every key over the
threshold gets its grid, however many there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.session import stage

PAIRS_PER_TASK = 4_000_000


def hot_keys(
    left: DataFrame,
    right: DataFrame,
    key: str = "j",
    pairs_per_task: int = PAIRS_PER_TASK,
) -> DataFrame:
    """Middle keys producing more than ``pairs_per_task`` pairs, with their
    grid shape ``(_ls, _rs)``: left rows split ``_ls`` ways, right rows ``_rs``."""
    ln = left.groupBy(key).agg(F.count(F.lit(1)).alias("_ln"))
    rn = right.groupBy(key).agg(F.count(F.lit(1)).alias("_rn"))
    pairs = F.col("_ln") * F.col("_rn")
    cells = F.ceil(pairs / F.lit(pairs_per_task))
    ls = F.greatest(F.lit(1), F.least(cells, F.round(F.sqrt(cells * F.col("_ln") / F.col("_rn")))))
    return (
        ln.join(rn, key)
        .where(pairs > pairs_per_task)
        .select(key, ls.cast("int").alias("_ls"), F.ceil(cells / ls).cast("int").alias("_rs"))
    )


def _gridded_join(left: DataFrame, right: DataFrame, key: str, hot: DataFrame, condition=None) -> DataFrame:
    """Join ``left`` and ``right`` on ``key``: keys in ``hot`` through the grid,
    all other keys through a plain equi-join. ``condition(l, r)`` is an
    optional extra join predicate over the two aliased sides."""
    lf = left.join(hot, key, "left")
    rf = right.join(hot, key, "left")
    cold_l = lf.where(F.col("_ls").isNull()).select(*left.columns)
    cold_r = rf.where(F.col("_ls").isNull()).select(*right.columns)
    hot_l = lf.where(F.col("_ls").isNotNull()).select(
        *left.columns,
        F.pmod(F.xxhash64(*left.columns), F.col("_ls")).alias("_a"),
        F.explode(F.sequence(F.lit(0), F.col("_rs") - 1)).alias("_b"),
    )
    hot_r = rf.where(F.col("_ls").isNotNull()).select(
        *right.columns,
        F.explode(F.sequence(F.lit(0), F.col("_ls") - 1)).alias("_a"),
        F.pmod(F.xxhash64(*right.columns), F.col("_rs")).alias("_b"),
    )

    def join(l: DataFrame, r: DataFrame, keys: list[str]) -> DataFrame:
        l, r = l.alias("l"), r.alias("r")
        cond = [F.col(f"l.{k}") == F.col(f"r.{k}") for k in keys]
        if condition is not None:
            cond.append(condition(F.col, "l", "r"))
        return l.join(r, cond)

    out_cols = [F.col(f"l.{c}").alias(f"l_{c}") for c in left.columns] + [
        F.col(f"r.{c}").alias(f"r_{c}") for c in right.columns
    ]
    cold = join(cold_l, cold_r, [key]).select(*out_cols)
    hotj = join(hot_l, hot_r, [key, "_a", "_b"]).select(*out_cols)
    return cold.unionAll(hotj)


def _entry(matrix: DataFrame) -> list[str]:
    return [c for c in matrix.columns if c == "entry"]


def sparse_partial_products(
    left: DataFrame,
    right: DataFrame,
    pairs_per_task: int = PAIRS_PER_TASK,
    carry: tuple[str, ...] = (),
    upper_only: bool = False,
) -> DataFrame:
    """Every product ``(i, k, v)`` of a left entry ``(i, j, v)`` and a right
    entry ``(j, k, v)`` with equal ``j``, unsummed; ``v`` keeps the inputs'
    type (two FLOATs give a 32-bit product). Left columns named in
    ``carry`` are passed through to each product. With ``upper_only``, only
    pairs with ``i < k`` are produced (for symmetric products).

    A column ``entry`` that tells rows apart, if there is one, keeps repeated
    entries of a hot key from meeting in one cell of its grid."""
    a = left.select("i", "j", "v", *carry, *_entry(left))
    b = right.select("j", "k", "v", *_entry(right))
    # The hot keys feed four branches of the join and are counted once.
    hot = stage(hot_keys(a, b, "j", pairs_per_task), "hot-keys")
    cond = (lambda col, l, r: col(f"{l}.i") < col(f"{r}.k")) if upper_only else None
    joined = _gridded_join(a, b, "j", hot, cond)
    return joined.select(
        F.col("l_i").alias("i"),
        F.col("r_k").alias("k"),
        (F.col("l_v") * F.col("r_v")).alias("v"),
        *[F.col(f"l_{c}").alias(c) for c in carry],
    )


def sparse_multiply(
    left: DataFrame, right: DataFrame, pairs_per_task: int = PAIRS_PER_TASK, upper_only: bool = False
) -> DataFrame:
    """The product ``C = A x B``: one row ``(i, k, v DOUBLE)`` per cell with at
    least one partial product, ``v`` the double sum of the 32-bit products.

    Spark sums partially right after the join, in the same task, so only
    one row per cell and task is shuffled.
    """
    return (
        sparse_partial_products(left, right, pairs_per_task, upper_only=upper_only)
        .groupBy("i", "k")
        .agg(F.sum(F.col("v").cast("double")).alias("v"), F.count(F.lit(1)).alias("pairs"))
    )


def symmetric_gram(m: DataFrame, pairs_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """Off-diagonal cells of ``M^T M`` for ``m(i, j, v)`` (rows ``i`` paired
    through a shared ``j``): ``(i, k, v, pairs)`` for ``i != k``.

    The product is symmetric, so only the ``i < k`` triangle is joined and
    summed, and its mirror image is added afterwards: half the pairs.
    """
    right = m.select("j", F.col("i").alias("k"), "v")
    upper = sparse_multiply(m, right, pairs_per_task, upper_only=True)
    # Both orientations of each cell from one pass over the triangle (a
    # union would plan the triangle twice).
    both = F.array(
        F.struct(F.col("i").alias("i"), F.col("k").alias("k")),
        F.struct(F.col("k").alias("i"), F.col("i").alias("k")),
    )
    return upper.select(F.explode(both).alias("_c"), "v", "pairs").select("_c.i", "_c.k", "v", "pairs")


def gram_matrix(right: DataFrame, pairs_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """``B^T B`` of a ``(j, k, v)`` matrix: ``(k1, k2, v DOUBLE)`` per column pair
    sharing a row, through the same skew-aware join."""
    bt = right.select(F.col("k").alias("i"), "j", "v")
    return (
        sparse_multiply(bt, right, pairs_per_task)
        .select(F.col("i").alias("k1"), F.col("k").alias("k2"), "v")
    )
