"""Prefix trie of conversations, some of which continue others, without rebuilding any text.

A conversation may begin with the head of another: it is then that head, followed by its own turns from
some point on. The trie shows which beginnings conversations share, and so what a model need read only once.

Every prefix gets a fingerprint: the sum of its turns' hashes, each times a base to the power of its
position, modulo a prime. Fingerprints form a monoid: that of two pieces end to end follows from the pieces'
own and their lengths. So each stored turn's prefix is fingerprinted once, and the prefixes of a continued
conversation are combined from those of the head and those of its own turns. Rows refer to stored turns and
never hold a text. Groups with one fingerprint are verified by the digests of the turns they refer to and by
their parents; should two differ, all is repeated with other bases.

The trie is never walked. A node belongs to its smallest member, and the nodes of a conversation are the last
ones on its way. Sums over a subtree are therefore sums over the members of its top.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.operators.sequence import number_in_order
from skein.session import cut_lineage

PRIME = (1 << 31) - 1
LANES = range(4)
_NODE = ["depth", "a", "b"]
_IDS_TOGETHER_BITS = 12
_DEPTHS_TOGETHER = 4096


def _base(lane: int, attempt: int) -> int:
    # Powers of 7 reach every number below the prime.
    return pow(7, 1_000_003 * (lane + 1) + 2 * attempt, PRIME)


def _power(base: int, exponent: Column) -> Column:
    """``base ** exponent`` modulo the prime, for exponents below 2 ** 32, by their four bytes."""
    out = F.lit(1).cast("bigint")
    for shift in range(0, 32, 8):
        powers = F.expr(f"array({', '.join(f'{pow(base, digit << shift, PRIME)}L' for digit in range(256))})")
        out = out * powers[F.shiftright(exponent, shift).bitwiseAND(255).cast("int")] % PRIME
    return out


def _running_sums(rows: DataFrame, key: str, order: str, bucket: Column, sums: list[str]) -> DataFrame:
    """Replace the columns ``sums`` by their sums up to each row of a ``key``, in ``order``.

    ``bucket`` rises with the order; a key's rows are summed bucket by bucket, so that none needs one task.
    """
    rows = rows.withColumn("__bucket", bucket)
    inside = Window.partitionBy(key, "__bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(key).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(key, "__bucket").agg(*[F.sum(c).alias(c) for c in sums])
    offsets = totals.select(key, "__bucket", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"__{c}") for c in sums])
    local = rows.withColumns({c: F.sum(c).over(inside) for c in sums})
    added = local.join(offsets, [key, "__bucket"]).withColumns({c: F.col(c) + F.col(f"__{c}") for c in sums})
    return added.drop("__bucket", *[f"__{c}" for c in sums])


def _ordered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, pos, digest, chars``: the turns of every conversation, numbered from 1, without texts."""
    known = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        # Equal rows can change places, so that very many of them need not stay together.
        F.monotonically_increasing_id().alias("tie"),
    )
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text"), F.col("tie")]
    ordered = known.repartitionByRange(*order).sortWithinPartitions(*order)
    said = F.concat(F.char_length("role").cast("string"), F.lit(":"), F.col("role"), F.col("text"))
    light = ordered.select(
        "conv_id",
        F.monotonically_increasing_id().alias("at"),
        F.unhex(F.md5(said)).alias("digest"),
        F.char_length("text").cast("bigint").alias("chars"),
    )
    # The upper bits of the ids number the ranges.
    numbered = number_in_order(cut_lineage(light), ["conv_id"], [F.col("at")], F.shiftright("at", 33), "pos")
    return numbered.select("conv_id", F.col("pos") + 1, "digest", "chars").toDF("conv_id", "pos", "digest", "chars")


def _fingerprinted(ordered: DataFrame, attempt: int) -> DataFrame:
    """Add to each stored turn the fingerprints of the prefix that it ends (``p*``) and of the one before (``q*``)."""
    own = {
        f"x{k}": F.pmod(F.xxhash64("digest", F.lit(2 * attempt + k)), F.lit(PRIME)) * _power(_base(k, attempt), F.col("pos")) % PRIME
        for k in LANES
    }
    terms = cut_lineage(ordered.withColumns(own | {f"p{k}": own[f"x{k}"] for k in LANES}))
    summed = _running_sums(terms, "conv_id", "pos", F.floor(F.col("pos") / _DEPTHS_TOGETHER), [f"p{k}" for k in LANES])
    lanes = [(F.col(f"p{k}") % PRIME).alias(f"p{k}") for k in LANES]
    earlier = [((F.col(f"p{k}") - F.col(f"x{k}")) % PRIME).alias(f"q{k}") for k in LANES]
    return cut_lineage(summed.select("conv_id", "pos", "digest", "chars", *lanes, *earlier))


def _plans(stored: DataFrame, forks: DataFrame) -> DataFrame:
    """How each conversation is put together, with the fingerprints of its head and of its own replaced turns.

    ``own``: its stored turns; ``head``: how many of them are replaced; ``shared``: by how many turns of ``base_id``.
    """
    lengths = cut_lineage(stored.groupBy("conv_id").agg(F.max("pos").alias("own")))
    forks = forks.select("conv_id", F.col("base_id").cast("bigint").alias("base_id"), F.col("head").cast("bigint").alias("head"))
    plans = lengths.join(forks.where("head > 0"), "conv_id", "left").withColumn("head", F.coalesce("head", F.lit(0)))
    plans = plans.join(lengths.toDF("base_id", "base_own"), "base_id", "left")
    plans = plans.withColumn("shared", F.least("head", F.coalesce("base_own", F.lit(0)))).drop("base_own")
    lanes = [F.col(f"p{k}") for k in LANES]
    of_head = stored.select(F.col("conv_id").alias("base_id"), F.col("pos").alias("shared"), *lanes)
    of_head = of_head.toDF("base_id", "shared", *[f"s{k}" for k in LANES])
    replaced = stored.select("conv_id", "pos", *lanes).toDF("conv_id", "last", *[f"c{k}" for k in LANES])
    plans = plans.join(of_head, ["base_id", "shared"], "left")
    plans = plans.withColumn("last", F.least("head", "own")).join(replaced, ["conv_id", "last"], "left").drop("last")
    return cut_lineage(plans.fillna(0, [f"{c}{k}" for c in "sc" for k in LANES]))


def _prefixes(stored: DataFrame, plans: DataFrame, attempt: int) -> DataFrame:
    """A row for each prefix of each conversation: node, parent node (``up_a, up_b``), last turn, and if it ends there."""

    def packed(lanes: list[Column], names: tuple[str, str]) -> list[Column]:
        return [(lanes[k] * (1 << 31) + lanes[k + 1]).alias(name) for k, name in zip((0, 2), names)]

    def rows(df: DataFrame, depth: Column, here: list[Column], before: list[Column], ends: Column) -> DataFrame:
        node = [depth.cast("bigint").alias("depth"), *packed(here, ("a", "b")), *packed(before, ("up_a", "up_b"))]
        return df.select("conv_id", *node, "digest", "chars", ends.alias("ends"))

    none = [F.lit(0).cast("bigint")] * len(LANES)
    textless = plans.withColumns({"digest": F.lit(b""), "chars": F.lit(0).cast("bigint")})
    roots = rows(textless, F.lit(0), none, none, F.expr("shared = 0 AND own <= head"))

    turns = stored.withColumnRenamed("conv_id", "base_id")
    heads = plans.where("shared > 0").select("conv_id", "base_id", "shared", "own", "head").join(turns, "base_id")
    here, before = ([F.col(f"{c}{k}") for k in LANES] for c in "pq")
    heads = rows(heads.where("pos <= shared"), F.col("pos"), here, before, F.expr("pos = shared AND own <= head"))

    later = stored.join(plans, "conv_id").where("pos > head")
    # Own turns move towards the front where the head has fewer turns than it replaces.
    moved = {k: _power(pow(_base(k, attempt), -1, PRIME), F.col("head") - F.col("shared")) for k in LANES}
    joined = lambda c: [(F.col(f"s{k}") + moved[k] * F.pmod(F.col(f"{c}{k}") - F.col(f"c{k}"), F.lit(PRIME))) % PRIME for k in LANES]
    later = rows(later, F.expr("shared + pos - head"), joined("p"), joined("q"), F.expr("pos = own"))
    return cut_lineage(roots.unionByName(heads).unionByName(later))


def _end_digests(prefixes: DataFrame) -> DataFrame:
    """For nodes where conversations end, the SHA-256 of their ids in ascending order, joined by commas.

    Ids are joined in blocks of bounded size, and a node's blocks are hashed as they stream by.
    """
    block = F.shiftright("conv_id", _IDS_TOGETHER_BITS).alias("block")
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    blocks = prefixes.where("ends").groupBy(*_NODE, block).agg(ids.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch[c].to_pylist() for c in (*_NODE, "ids"))):
                if key == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = key, hashlib.sha256(ids.encode())
            yield _digest_rows(done)
        yield _digest_rows([(*node, state.hexdigest())] if node else [])

    in_order = blocks.repartition(*_NODE).sortWithinPartitions(*_NODE, "block")
    return in_order.mapInArrow(digest, "depth bigint, a bigint, b bigint, ends_sha256 string")


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    kinds = [pa.int64()] * 3 + [pa.string()]
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], [*_NODE, "ends_sha256"])


def _verified_nodes(ordered: DataFrame, forks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All nodes and all prefixes, by fingerprints under which only equal prefixes meet."""
    for attempt in count():
        stored = _fingerprinted(ordered, attempt)
        prefixes = _prefixes(stored, _plans(stored, forks), attempt)
        nodes = cut_lineage(
            prefixes.groupBy(*_NODE).agg(
                F.min("conv_id").alias("conv_id"),
                F.count(F.lit(1)).alias("n_convs"),
                F.count_if("ends").alias("ended"),
                F.max("chars").alias("chars"),
                F.min(F.struct("up_a", "up_b", "digest")).alias("turn"),
                F.max(F.struct("up_a", "up_b", "digest")).alias("other_turn"),
            )
        )
        if nodes.where("turn <> other_turn").isEmpty():
            return nodes.select("*", "turn.up_a", "turn.up_b").drop("turn", "other_turn"), prefixes


def prefix_trie(turns: DataFrame, forks: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (``conv_id, turn, role, text``).

    ``forks`` (``conv_id, base_id, head``, at most one row each) names conversations that continue others: the
    first ``head`` stored turns of ``base_id`` (all if it has fewer, none if it is absent) take the place of their
    own first ``head``. Other conversations are as stored.

    Returns ``conv_id`` (the smallest member), ``depth`` (number of turns; 0 for the root, which all share),
    ``parent_conv_id`` (NULL for the root), ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes
    in the subtree, the top included), ``saved_tokens`` (over the subtree, characters of each node's last turn
    times its members but one) and ``ends_sha256`` (digest of the ids of the members that end here).

    Turns are ordered by ``turn``, NULL first, then by role and text; repeated rows are turns of their own.
    NULL roles and texts count as empty. Rows without ``conv_id`` are left out, other columns ignored; without
    conversations there is no node.
    """
    nodes, prefixes = _verified_nodes(cut_lineage(_ordered_turns(turns)), forks)
    weighted = nodes.withColumn("above", (F.col("n_convs") - 1) * F.col("chars"))
    owners = cut_lineage(
        weighted.groupBy("conv_id").agg(
            F.sum("above").alias("owned"), F.max((F.col("ended") == F.col("n_convs")).cast("bigint")).alias("leaf")
        )
    )
    below = prefixes.select("conv_id", *_NODE).join(owners, "conv_id").groupBy(*_NODE)
    below = below.agg(F.sum("leaf").alias("n_leaves"), F.sum("owned").alias("owned"))
    # What the smallest member owns above the node isn't in its subtree.
    bucket = F.floor(F.col("depth") / _DEPTHS_TOGETHER)
    summed = _running_sums(weighted, "conv_id", "depth", bucket, ["above"])
    summed = summed.withColumn("above", F.col("above") - (F.col("n_convs") - 1) * F.col("chars"))

    up = ["up_depth", "up_a", "up_b"]
    summed = summed.withColumn("up_depth", F.col("depth") - 1)
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b"))
    parents = nodes.select(*_NODE, "conv_id").toDF(*up, "parent_conv_id")
    joined = (
        summed.join(below, _NODE)
        .join(children.agg(F.count(F.lit(1)).alias("n_children")), _NODE, "left")
        .join(_end_digests(prefixes), _NODE, "left")
        .join(parents, up, "left")
    )
    return joined.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("bigint").alias("n_children"),
        "n_leaves",
        (F.col("owned") - F.col("above")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
