"""The trie of conversations that begin alike, without building their texts.

Conversations can borrow their first turns from a base conversation. Such a rebuilt
conversation exists only as fingerprints: each stored conversation gives the
fingerprints of all its prefixes, and those of a rebuilt one combine the fingerprint
of the base's head with that of its own turns after it. Rebuilt prefixes of one length
with the same fingerprint are a node.

The nodes are then confirmed. Turns with the same hash must have the same role and
text, and all members of a node must have come from the same parent node by the same
turn. From the root on, their turns are then the same. If any differ, everything is
hashed anew.

A node is known by its smallest member and its depth. Sums over subtrees take in
twice the depth in each pass.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.llm.fingerprints import PRIMES, bases, power
from souk.llm.storage import stored

SPACES = r"[\x20\x09-\x0D]+"
BLOCK_BITS = 10
FIRST_BLOCK = -(1 << 62)
PARTS = range(len(PRIMES))
NODE = ["depth", *(f"f{k}" for k in PARTS)]


@dataclass
class PrefixTrie:
    """nodes: conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves and
    saved_tokens. ends: member, and the node (conv_id, depth) it ends at."""

    nodes: DataFrame
    ends: DataFrame


def hashed_turns(turns: DataFrame, seed: int) -> DataFrame:
    """The turns with a residue v0, v1, ... of their role and text for each prime."""
    return turns.withColumns({f"v{k}": F.pmod(F.xxhash64(F.lit(seed), F.lit(k), "role", "text"), F.lit(PRIMES[k])) for k in PARTS})


def _prefixes(turns: DataFrame, seed: int) -> DataFrame:
    """Each turn's place in its conversation, and the values of the prefixes that end
    with it (f0, ...) and before it (g0, ...).

    A conversation is summed in blocks of turn numbers, and each block is then
    shifted to its place, so one of any length is shared by many tasks.
    """
    block = F.coalesce(F.shiftright("turn", BLOCK_BITS), F.lit(FIRST_BLOCK))
    within = Window.partitionBy("conv_id", "block").orderBy(F.col("turn").asc_nulls_first(), "role", *(f"v{k}" for k in PARTS))
    placed = turns.withColumn("block", block).withColumn("place", (F.row_number().over(within) - 1).cast("long"))
    powers = list(zip(bases(seed), PRIMES))
    terms = placed.withColumns({f"t{k}": F.col(f"v{k}") * power(*powers[k], F.col("place")) % PRIMES[k] for k in PARTS})
    running = within.rowsBetween(Window.unboundedPreceding, 0)
    terms = terms.withColumns({f"s{k}": F.sum(f"t{k}").over(running) % PRIMES[k] for k in PARTS})

    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = terms.groupBy("conv_id", "block").agg(F.count("*").alias("n"), *(F.sum(f"t{k}").alias(f"b{k}") for k in PARTS))
    blocks = blocks.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    blocks = blocks.withColumns({f"shift{k}": power(*powers[k], F.col("before")) for k in PARTS})
    blocks = blocks.select("conv_id", "block", "before", *(f"shift{k}" for k in PARTS), *(
        F.coalesce(F.sum(F.col(f"b{k}") % PRIMES[k] * F.col(f"shift{k}") % PRIMES[k]).over(earlier), F.lit(0)).alias(f"b{k}")
        for k in PARTS))

    def prefix(k: int, own: Column) -> Column:
        return (F.col(f"b{k}") + F.col(f"shift{k}") * F.pmod(own, F.lit(PRIMES[k]))) % PRIMES[k]
    return terms.join(blocks, ["conv_id", "block"]).select(
        "conv_id", (F.col("before") + F.col("place")).alias("place"), "words",
        *(prefix(k, F.col(f"s{k}")).alias(f"f{k}") for k in PARTS),
        *(prefix(k, F.col(f"s{k}") - F.col(f"t{k}")).alias(f"g{k}") for k in PARTS))


def _rebuilt(prefixes: DataFrame, seed: int, base: Column, head: Column, longest_head: int) -> DataFrame:
    """Every prefix of every rebuilt conversation, the empty one included.

    ``ends`` tells the whole conversation from its other prefixes.
    """
    first = F.when(F.col("place") < longest_head, F.struct("place", "words", *(f"f{k}" for k in PARTS)))
    convs = stored(prefixes.groupBy("conv_id").agg(F.count("*").alias("n"), F.sort_array(F.collect_list(first)).alias("own")),
                   "heads")
    lent = convs.select(F.col("conv_id").alias("base"), F.col("n").alias("lent_n"), F.col("own").alias("lent"))
    plans = convs.select("*", base.alias("base"), head.cast("int").alias("head")).join(lent, "base", "left")
    plans = plans.withColumn("taken", F.least("head", F.coalesce("lent_n", F.lit(0))).cast("int"))
    plans = plans.withColumn("length", F.col("taken") + F.greatest(F.col("n") - F.col("head"), F.lit(0)))

    def value(turns: str, length: Column, k: int) -> Column:
        return F.when(length > 0, F.get(turns, length - 1)[f"f{k}"]).otherwise(0)

    depth = F.col("depth")
    heads = plans.withColumn("depth", F.explode(F.sequence(F.lit(0), "taken"))).select(
        "conv_id", depth.cast("long").alias("depth"), F.when(depth > 0, F.get("lent", depth - 1)["words"]).otherwise(0).alias("words"),
        *(value("lent", depth, k).alias(f"f{k}") for k in PARTS), *(value("lent", depth - 1, k).alias(f"g{k}") for k in PARTS),
        (depth == F.col("length")).alias("ends"))

    # Where the base has too few turns, the own ones move up by the difference.
    back = [F.lit([pow(b, -i, p) for i in range(longest_head + 1)]).cast("array<bigint>") for b, p in zip(bases(seed), PRIMES)]
    skipped = F.least("head", "n").cast("int")
    shifts = plans.select(
        "conv_id", "head", "taken", "length", *(value("lent", F.col("taken"), k).alias(f"head{k}") for k in PARTS),
        *(value("own", skipped, k).alias(f"skipped{k}") for k in PARTS),
        *(F.get(back[k], F.col("head") - F.col("taken")).alias(f"back{k}") for k in PARTS))

    def moved(name: str, k: int) -> Column:
        own = F.pmod(F.col(f"{name}{k}") - F.col(f"skipped{k}"), F.lit(PRIMES[k]))
        return ((F.col(f"head{k}") + F.col(f"back{k}") * own) % PRIMES[k]).alias(f"{name}{k}")
    tails = prefixes.join(shifts, "conv_id").where("place >= head").withColumn("depth", F.expr("taken + place - head + 1"))
    return heads.unionByName(tails.select("conv_id", "depth", "words", *(moved("f", k) for k in PARTS),
                                          *(moved("g", k) for k in PARTS), (depth == F.col("length")).alias("ends")))


def _subtree_sums(nodes: DataFrame, sums: list[str]) -> DataFrame:
    """Replace each of ``sums`` by its sum over the node and all below it.

    After each pass a node holds the sums of twice as many levels, and ``up`` names
    its ancestor at that distance.
    """
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    rows, reach = nodes.withColumn("up", F.col("parent_conv_id")), 1
    while reach <= deepest:
        at = (F.col("depth") - reach).alias("depth")
        below = rows.where("up is not null").groupBy(F.col("up").alias("conv_id"), at).agg(*(F.sum(c).alias(f"more_{c}") for c in sums))
        further = rows.where("up is not null").select(
            F.col("conv_id").alias("up"), (F.col("depth") + reach).alias("depth"), F.col("up").alias("next_up"))
        rows = rows.join(below, ["conv_id", "depth"], "left").withColumns(
            {c: F.col(c) + F.coalesce(f"more_{c}", F.lit(0)) for c in sums}).drop(*(f"more_{c}" for c in sums))
        rows = stored(rows.join(further, ["up", "depth"], "left").drop("up").withColumnRenamed("next_up", "up"), "subtrees")
        reach *= 2
    return rows.drop("up")


def prefix_trie(conversations: DataFrame, base: Column, head: Column, longest_head: int) -> PrefixTrie:
    """All distinct beginnings of the rebuilt conversations, and what sharing them saves.

    ``conversations`` has conv_id, turn, role and text. Conversation c consists of the
    first ``head`` turns of conversation ``base`` (fewer if it has fewer, none if
    there is no such one) and its own turns after its first ``head``. Both are
    expressions of conv_id, and ``head`` is at most ``longest_head``.

    Turns go by number, a missing number first; turns with the same number go by role
    and then in a fixed order. Repeated rows are turns of their own. Null role or text
    counts as empty. Rows without conv_id are left out, and an empty table has no
    nodes, not even a root. saved_tokens counts the words of a node's last turn once
    for each member but one, summed over the subtree.
    """
    words = F.size(F.filter(F.split("text", SPACES), lambda w: w != ""))
    turns = conversations.where(F.col("conv_id").isNotNull()).select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    symbols = [f"v{k}" for k in PARTS]
    for seed in count():
        hashed = hashed_turns(turns, seed)
        same_hash = hashed.groupBy(*symbols).agg(*(f(c).alias(f"{f.__name__}_{c}") for c in ("role", "text") for f in (F.min, F.max)))
        if same_hash.where("min_role <> max_role or min_text <> max_text").count():
            continue
        prefixes = stored(_prefixes(hashed.select("conv_id", "turn", "role", words.cast("long").alias("words"), *symbols), seed), "prefixes")
        members = stored(_rebuilt(prefixes, seed, base, head, longest_head), "members")
        found = stored(members.groupBy(*NODE).agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("words").alias("words"),
            *(f(f"g{k}").alias(f"{f.__name__}_g{k}") for k in PARTS for f in (F.min, F.max))), "nodes")
        if not found.where(" or ".join(f"min_g{k} <> max_g{k}" for k in PARTS)).count():
            break

    parents = found.select((F.col("depth") + 1).alias("depth"), *(F.col(f"f{k}").alias(f"min_g{k}") for k in PARTS),
                           F.col("conv_id").alias("parent_conv_id")).where("depth > 0")
    linked = found.join(parents, ["depth", *(f"min_g{k}" for k in PARTS)], "left")
    children = linked.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count("*").alias("n_children"))
    nodes = stored(linked.join(children, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")),
        "trie")
    ends = members.where("ends").select(F.col("conv_id").alias("member"), *NODE).join(found.select("conv_id", *NODE), NODE)
    return PrefixTrie(_subtree_sums(nodes, ["n_leaves", "saved_tokens"]), ends.select("member", "conv_id", "depth"))


def member_digests(ends: DataFrame) -> DataFrame:
    """conv_id, depth, and the SHA-256 of the node's members: ascending, joined by commas.

    The ids are first joined in short runs. The runs of a node then stream through one
    task in order, since a SHA-256 takes its input in order; none are held back.
    """
    runs = ends.groupBy("conv_id", "depth", F.shiftright("member", BLOCK_BITS).alias("run")).agg(
        F.array_join(F.sort_array(F.collect_list("member")).cast("array<string>"), ",").alias("ids"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(node: tuple, digest) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"conv_id": [node[0]], "depth": [node[1]], "sha256": [digest.hexdigest()]})

        node = digest = None
        for batch in batches:
            for *key, ids in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "depth", "ids"))):
                if key == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node:
                    yield row(node, digest)
                node, digest = key, hashlib.sha256(ids.encode())
        if node:
            yield row(node, digest)

    ordered = runs.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "run")
    return ordered.select("conv_id", "depth", "ids").mapInArrow(digests, "conv_id long, depth long, sha256 string")


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """The trie of all conversations, each rebuilt on the head of the first of its
    twenty, with a digest of the conversations that end at each node."""
    conv_id = F.col("conv_id")
    trie = prefix_trie(spark.read.parquet(f"{folder}/conversations.parquet"), base=conv_id - conv_id % 20,
                       head=F.crc32(conv_id.cast("string")) % 4, longest_head=3)
    digest = F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    return trie.nodes.join(member_digests(trie.ends), ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", digest)
