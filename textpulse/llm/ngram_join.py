"""Groups of documents whose word shingles overlap: a Jaccard self-join with adaptive prefixes.

Two documents link when their sets of shingles have a Jaccard similarity of at least ``threshold``.
The join finds every such link that can join two groups:

1. Shingles are counted in a fixed number of buckets over the whole corpus. Each document orders
   its shingles from rare to common by these counts and keeps a prefix. A prefix of
   ``n - ceil(threshold * n) + m`` shingles shares at least ``m`` shingles with that of every
   document it links to. Each document picks the ``m`` for which reading the prefix's posting lists
   and verifying the expected candidates cost least.
2. Documents with equal sets are one node. Nodes that share a minimum hash are verified against
   the most typical of them, which joins large groups of near copies through one pair per member.
3. Prefix shingles that still occur in different groups give the remaining candidates. Members of a
   shingle's largest group are only compared with the others, never with each other. A pair is
   verified once it shares as many prefix shingles as the smaller of its two ``m``, and if the numbers
   of shingles in each range of hashes leave room for a link.
4. Large families of texts that differ a little too much share common shingles with each other, too.
   Step 2 leaves the number of shingles that each node shares with its typical node, and those it
   does not share. Where the first are too few for a link, two nodes of one family can only link
   through the second, so they meet on those alone.

Verification compares the whole sets. Buckets and filters only decide what is compared, so they
cost time when they fill up, but lose no link.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textpulse.llm.components import components
from textpulse.llm.shingles import WordHashes, mix, shingles
from textpulse.sources.tables import new_output_dir, write_parquet

# Buckets of the shingle counts, which every task receives (2 MB).
COUNT_BUCKETS = 1 << 18
# Bits of the filter on shared shingles (8 MB), and buckets of the filter on needed documents.
SHARED_BITS = 1 << 26
DOCUMENT_BUCKETS = 1 << 19
# Longest extension of a prefix, and the cost of verifying a pair in posting-list reads.
MOST_MATCHES = 4
VERIFY_COST = 50
# Minimum hashes per node for the first round, and how many of 64 sketch bits its pairs may differ in.
# Sets with a similarity of 0.8 differ in about 6; what differs in more is left to the second round.
MIN_HASHES = 3
SKETCH_DIFFERENCE = 14
# Ranges of hashes in which each set counts its shingles.
RANGES = 128
# Pairs that are verified against one copy of a text.
PAIRS_PER_COPY = 500

_SIGNATURE = ("doc_id long, text_hash long, n_shingles long, node long, min_hashes array<long>, sketch long, "
              "matches int, typical double, ranges binary, prefix array<long>")


def _needed(n: int, threshold: Fraction) -> int:
    """Least number of a set's ``n`` shingles that a linked set holds."""
    return -(-n * threshold.numerator // threshold.denominator)


def similar(a: np.ndarray, b: np.ndarray, threshold: Fraction) -> bool:
    """Whether two sorted sets of shingles reach the threshold, without rounding."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return threshold.denominator * shared >= threshold.numerator * (len(a) + len(b) - shared)


def _bucket_counts(docs: DataFrame, size: int) -> np.ndarray:
    """Number of documents per bucket of shingles."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, counts = WordHashes(), np.zeros(COUNT_BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(counts, np.unique(shingles(text, size, hashes)) & np.uint64(COUNT_BUCKETS - 1), 1)
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"bucket": used, "n": counts[used]})

    rows = docs.select("text").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(COUNT_BUCKETS, np.int64)
    counts[rows["bucket"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return counts


def choose_prefix(found: np.ndarray, counts: np.ndarray, threshold: Fraction) -> tuple[int, np.ndarray]:
    """The number of matches a document asks for, and the prefix that guarantees them."""
    load = counts[found & np.uint64(COUNT_BUCKETS - 1)]
    order = np.lexsort((found, load))
    needed = _needed(len(found), threshold)
    spare = len(found) - needed
    # What a bucket holds beyond the average is taken for the shingle's own documents.
    reads = np.cumsum(np.maximum(load[order] - counts.mean(), 0))
    matches = np.arange(1, min(MOST_MATCHES, needed) + 1)
    expected = reads[spare + matches - 1]
    best = int(matches[np.argmin(expected + VERIFY_COST * expected / matches + matches)])
    return best, found[order[:spare + best]]


def sketch(found: np.ndarray) -> int:
    """One bit of the least hash in each of 64 ranges: similar sets differ in few bits."""
    edges = np.arange(64, dtype=np.uint64) << np.uint64(58)
    least = found[np.searchsorted(found, edges) % len(found)]
    return int(np.packbits((least & np.uint64(1)).astype(np.uint8)).view(np.int64)[0])


def range_counts(found: np.ndarray) -> bytes | None:
    """Number of a sorted set's shingles in each range of hashes; None for sets too large for 16-bit counts."""
    if len(found) >= 1 << 16:
        return None
    edges = np.arange(RANGES, dtype=np.uint64) * np.uint64((1 << 64) // RANGES)
    return np.diff(np.searchsorted(found, edges), append=len(found)).astype(np.uint16).tobytes()


def most_shared(a: bytes | None, b: bytes | None) -> int:
    """Upper bound of what two sets share: in each range no more than the smaller count."""
    return 1 << 31 if a is None or b is None else int(np.minimum(np.frombuffer(a, np.uint16), np.frombuffer(b, np.uint16)).sum(dtype=np.int64))


def _signatures(docs: DataFrame, size: int, threshold: Fraction, counts: np.ndarray) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(counts)
    steps = mix(np.arange(1, MIN_HASHES + 1, dtype=np.uint64))

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = np.unique(shingles(text, size, hashes))
                if len(found):
                    matches, prefix = choose_prefix(found, shared.value, threshold)
                    least = [mix(found ^ s).min().view(np.int64) for s in steps]
                    node = np.uint64(xxhash.xxh3_64_intdigest(found.tobytes())).view(np.int64)
                    typical = float(shared.value[found & np.uint64(COUNT_BUCKETS - 1)].mean())
                    rows.append((len(found), node, least, sketch(found), matches, typical, range_counts(found), prefix.view(np.int64)))
                else:
                    rows.append((0, *[None] * 7))
            out = pd.DataFrame(rows, columns=["n_shingles", "node", "min_hashes", "sketch", "matches", "typical", "ranges", "prefix"], dtype=object)
            yield pd.concat([batch[["doc_id", "text_hash"]].reset_index(drop=True), out], axis=1)

    return docs.mapInPandas(sign, _SIGNATURE)


def _neighbours(nodes: DataFrame) -> DataFrame:
    """Each node paired with the most typical one among those that share a minimum hash.

    Near copies of one text have its shingles in common, so the node whose shingles are the most
    frequent is the closest to all of them.
    """
    rows = nodes.select("node", "typical", "sketch", F.posexplode("min_hashes").alias("k", "least"))
    typical = rows.groupBy("k", "least").agg(F.max(F.struct("typical", "node", "sketch")).alias("to"))
    alike = F.bit_count(F.col("to.sketch").bitwiseXOR(F.col("sketch"))) <= SKETCH_DIFFERENCE
    return rows.join(typical, ["k", "least"]).where((F.col("to.node") != F.col("node")) & alike).select(
        F.col("to.node").alias("a"), F.col("node").alias("b"))


def _least_shared(a: str, b: str, threshold: Fraction) -> Column:
    """What two sets of these sizes must share to link; the small allowance keeps rounding on the safe side."""
    return F.ceil((F.col(a) + F.col(b)) * (threshold.numerator / (threshold.numerator + threshold.denominator)) - 1e-6)


def _verified(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, size: int, threshold: Fraction, folder: str) -> DataFrame:
    """Each pair with ``linked`` (whether the whole sets reach the threshold), ``inside`` (number of shared shingles)
    and ``outside`` (the shingles of ``b`` that ``a`` lacks).

    The pairs of a node ``a`` are dealt into groups of bounded size. Each group receives the text of
    ``a`` once, in front of the texts to compare it with.
    """
    pairs = write_parquet(pairs.distinct(), f"{folder}/pairs")
    groups = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / PAIRS_PER_COPY).alias("groups"))
    dealt = pairs.join(groups, "a").select("a", F.pmod(F.xxhash64("b"), "groups").alias("part"), "b")
    places = dealt.select("a", "part", F.col("b").alias("node")).unionByName(
        dealt.select("a", "part", F.col("a").alias("node")).distinct())
    row = F.xxhash64("doc_id", "text_hash")
    wanted = write_parquet(places.join(nodes.select("node", "rep.*"), "node").select(
        row.alias("row"), F.col("doc_id").alias("id"), "a", "part", "node"), f"{folder}/wanted")
    # Most documents have no candidate: the buckets of those that do keep the others out of the shuffle.
    bucket = F.pmod("row", F.lit(DOCUMENT_BUCKETS)).alias("bucket")
    texts = (docs.select("doc_id", "text", row.alias("row")).withColumn("bucket", bucket)
             .join(F.broadcast(wanted.select(bucket).distinct()), "bucket", "left_semi")
             .join(wanted, "row").where(F.col("doc_id").eqNullSafe(F.col("id"))).select("a", "part", "node", "text")
             .repartition("a", "part").sortWithinPartitions("a", "part", F.col("node") != F.col("a")))

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, first = WordHashes(), None
        for batch in batches:
            links = []
            for a, node, text in zip(batch["a"], batch["node"], batch["text"], strict=True):
                found = np.unique(shingles(text, size, hashes))
                if node == a:
                    first = found
                else:
                    outside = np.setdiff1d(found, first, assume_unique=True)
                    links.append((a, node, similar(first, found, threshold), len(found) - len(outside), outside.view(np.int64)))
            yield pd.DataFrame(links, columns=["a", "b", "linked", "inside", "outside"])

    return write_parquet(texts.mapInPandas(check, "a long, b long, linked boolean, inside long, outside array<long>"), f"{folder}/checked")


def _families(checked: DataFrame) -> DataFrame:
    """(node, hub, inside, outside): for each compared node, the typical node that was compared with most others.

    Such a node is its own hub, unless it was compared with one that has more members.
    """
    sizes = checked.groupBy(F.col("a").alias("hub")).agg(F.count(F.lit(1)).alias("members"))
    own = sizes.select(F.col("hub").alias("node"), "hub", "members", F.lit((1 << 31) - 1).cast("long").alias("inside"),
                       F.array().cast("array<long>").alias("outside"))
    rows = checked.select(F.col("b").alias("node"), F.col("a").alias("hub"), "inside", "outside").join(sizes, "hub").select(own.columns)
    return rows.unionByName(own).groupBy("node").agg(F.max(F.struct("members", "hub", "inside", "outside")).alias("best")).select(
        "node", "best.hub", "best.inside", "best.outside")


def _across_groups(rows: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame, Column]:
    """Two sides and a condition that join the rows of equal keys in different groups.

    The members of a key's largest group stand on one side only, so they never meet each other.
    """
    sizes = rows.groupBy(*keys, "component").agg(F.count(F.lit(1)).alias("n")).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("groups"), F.max(F.struct("n", "component"))["component"].alias("largest")).where("groups > 1")
    rows = rows.join(sizes.drop("groups"), keys)
    named = lambda side: [F.col(c).alias(f"{c}_{side}") for c in rows.columns if c not in (*keys, "largest")]
    apart = (F.col("component_a") != F.col("component_b")) & ((F.col("component_b") == F.col("largest")) | (F.col("node_a") < F.col("node_b")))
    return rows.where("component != largest").select(*keys, *named("a")), rows.select(*keys, "largest", *named("b")), apart


def _possible(pairs: DataFrame, nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """The pairs whose counts per range leave room for a link. Most others never need their texts."""
    side = lambda name: nodes.select(F.col("node").alias(name), F.col("ranges").alias(f"ranges_{name}"), F.col("n_shingles").alias(f"n_{name}"))

    def room(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            shared = np.array([most_shared(a, b) for a, b in zip(batch["ranges_a"], batch["ranges_b"], strict=True)], np.int64)
            total = (batch["n_a"] + batch["n_b"]).to_numpy()
            yield batch.loc[threshold.denominator * shared >= threshold.numerator * (total - shared), ["a", "b"]]

    return pairs.join(side("a"), "a").join(side("b"), "b").mapInPandas(room, "a long, b long")


def _by_key(postings: DataFrame) -> DataFrame:
    """The distinct postings, stored in buckets of their keys: what follows groups and joins them by key without moving them again."""
    spark, name = postings.sparkSession, f"ngram_postings_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (postings.repartition(buckets, "key").dropDuplicates(["key", "node"]).write.bucketBy(buckets, "key")
     .option("path", new_output_dir(spark, "ngram-postings")).saveAsTable(name))
    stored = spark.table(name)
    # The files stay: only the name was needed, to write buckets.
    spark.sql(f"DROP TABLE {name}")
    return stored


def _candidates(signed: DataFrame, groups: DataFrame, families: DataFrame, threshold: Fraction) -> DataFrame:
    """Pairs of nodes in different groups that share enough prefix shingles, or enough of what their family lacks."""
    spark = signed.sparkSession
    signed = signed.where("node is not null")
    known = signed.select("node", "prefix", "n_shingles", "matches").join(groups, "node", "left").join(families.drop("outside"), "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    # Only shingles of different groups can give new pairs.
    keys = known.select("component", F.explode("prefix").alias("key")).groupBy("key").agg(
        F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    bit = F.pmod("key", F.lit(SHARED_BITS)) + 1
    maps = keys.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect()
    shared = np.zeros((SHARED_BITS >> 15, 4096), np.uint8)
    for part, bits in maps:
        shared[part - 1] = np.frombuffer(bits, np.uint8)
    sent = spark.sparkContext.broadcast(shared.ravel())
    facts = ["node", "component", "n_shingles", "matches", "hub", "inside"]

    def select(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prefix, n = np.concatenate([np.zeros(0, np.int64), *batch["prefix"]]), batch["prefix"].map(len).to_numpy(np.int64)
            at = prefix & (SHARED_BITS - 1)
            kept = (sent.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
            place = np.arange(len(prefix)) - np.repeat(np.cumsum(n) - n, n) + 1
            row = np.repeat(np.arange(len(batch)), n)[kept]
            yield batch[facts].iloc[row].reset_index(drop=True).astype({"hub": "Int64", "inside": "Int64"}).assign(key=prefix[kept], place=place[kept])

    rows = known.mapInPandas(select, "node long, component long, n_shingles long, matches int, hub long, inside long, key long, place int")
    rows = _by_key(rows)
    # A shingle that only one family has can't link the nodes that share too little with it.
    within = rows.groupBy("key").agg(F.min("n_shingles").alias("n_least"), (
        (F.count("hub") == F.count(F.lit(1))) & (F.min("hub") == F.max("hub"))).alias("one_family"))
    rows = rows.join(within, "key").where(~F.col("one_family") | (F.col("inside") >= _least_shared("n_shingles", "n_least", threshold))).drop(
        "n_least", "one_family")
    a, b, apart = _across_groups(rows, ["key"])
    shared, asked = _least_shared("n_shingles_a", "n_shingles_b", threshold), F.least("matches_a", "matches_b")
    inside = F.least("inside_a", "inside_b")
    elsewhere = F.coalesce((F.col("hub_a") == F.col("hub_b")) & (inside < shared), F.lit(False))
    # For known sizes the prefixes are shorter: of near copies that differ too much, only their own rare shingles are left.
    near = (apart & ~elsewhere
            & (F.col("place_a") <= F.col("n_shingles_a") - shared + asked) & (F.col("place_b") <= F.col("n_shingles_b") - shared + asked))
    pair = [F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")]
    found = a.join(b, "key").where(near).groupBy(*pair).agg(F.count(F.lit(1)).alias("n"), F.min(asked).alias("least"))

    sizes = signed.select("node", "n_shingles").distinct()
    rest = families.join(sizes, "node").join(groups, "node", "left").select(
        "node", "n_shingles", "inside", "hub", F.coalesce("component", "node").alias("component"), F.explode("outside").alias("key"))
    a, b, apart = _across_groups(rest, ["hub", "key"])
    family = a.join(b, ["hub", "key"]).where(apart & (inside < shared)).groupBy(*pair).agg(
        F.count(F.lit(1)).alias("n"), F.min(shared - inside).alias("least"))
    return found.unionByName(family).where("n >= least").select("a", "b")


def similar_groups(docs: DataFrame, size: int = 5, threshold: Fraction = Fraction(4, 5)) -> DataFrame:
    """Group documents that link, directly or through others, by the Jaccard similarity of their shingles.

    Returns one row per row of ``docs`` (columns doc_id and text; others are ignored): doc_id,
    text_hash (xxhash64 of the text), n_shingles, component_id (smallest doc_id of the group),
    and keeper (whether the row's doc_id and text are those that stand for the group). Repeated
    rows repeat in the result. Null and blank texts have no shingles, link with nothing and keep
    their own doc_id. A row without doc_id can link, but never names a group; component_id is null
    where no row of the group has an id. Equal sets are recognised by a 64-bit hash.
    """
    spark = docs.sparkSession
    folder = new_output_dir(spark, "ngram-join")
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    signed = write_parquet(_signatures(docs, size, threshold, _bucket_counts(docs, size)), f"{folder}/signatures")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    nodes = write_parquet(signed.where("node is not null").groupBy("node").agg(
        F.min(order).alias("first"), F.first("min_hashes").alias("min_hashes"), F.first("sketch").alias("sketch"),
        F.first("typical").alias("typical"), F.first("n_shingles").alias("n_shingles"), F.first("ranges").alias("ranges")).select(
        "node", F.struct("first.doc_id", "first.text_hash").alias("rep"), "min_hashes", "sketch", "typical", "n_shingles", "ranges"), f"{folder}/nodes")

    checked = _verified(_neighbours(nodes), nodes, docs, size, threshold, f"{folder}/near")
    links = checked.where("linked").select("a", "b")
    more = _candidates(signed, components(links), _families(checked), threshold)
    more = _possible(write_parquet(more.distinct(), f"{folder}/candidates"), nodes, threshold)
    more = _verified(more, nodes, docs, size, threshold, f"{folder}/rest").where("linked").select("a", "b")
    groups = components(links.unionByName(more))

    named = nodes.join(groups, "node", "left").select("node", "rep", F.coalesce("component", "node").alias("component"))
    first = named.groupBy("component").agg(F.min(F.struct(F.col("rep.doc_id").isNull(), "rep.doc_id", "rep.text_hash")).alias("first"))
    named = named.join(first, "component").select("node", "first")
    own = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))
    return signed.select("doc_id", "text_hash", "n_shingles", "node").join(named, "node", "left").select(
        "doc_id", "text_hash", "n_shingles",
        F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
        (F.col("node").isNull() | own).alias("keeper"))


def keep_one_per_group(docs: DataFrame, size: int = 5, threshold: Fraction = Fraction(4, 5)) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group the row with the smallest doc_id stays.

    All columns stay. Of rows with equal doc_id and text one stays; blank texts are no copies of each other.
    """
    kept = similar_groups(docs, size, threshold).where("keeper").select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    marked = docs.withColumn("_text_hash", F.xxhash64("text"))
    same = marked["doc_id"].eqNullSafe(kept["_id"]) & (marked["_text_hash"] == kept["_hash"])
    return marked.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_text_hash"]).drop("_text_hash")


def document_components(spark, data_dir: str) -> DataFrame:
    """Near-copy groups of all documents: four-word shingles, Jaccard similarity of at least 0.85."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return similar_groups(docs, 4, Fraction(85, 100)).select("doc_id", "n_shingles", "component_id")
