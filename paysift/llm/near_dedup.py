"""Near-duplicate document clustering with MinHash LSH, Bayesian pruning and exact verification.

No step enumerates all pairs in a bucket, and bucket sizes are not capped:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each bucket member is compared with the bucket's lowest id, the pivot. This links a group of
   near-duplicates of any size in linear time.
3. Only buckets that still contain multiple clusters are searched further, and only across clusters.
   Members that share too few shingles with other clusters are filtered out. The rest are compared
   in tiles of bounded size, each of which returns only the links that merge two clusters.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    substring,
    when,
    xxhash64,
)

from paysift.llm.batches import iter_chunks, struct_array, values_of
from paysift.llm.components import connected_components
from paysift.llm.corpus import (
    join_lookup,
    make_arrow_udf,
    flat_map_groups,
    prepare_join_side,
    text_or_empty,
)
from paysift.llm.minhash import MinHash, prune_candidate_pairs
from paysift.sources.scratch import checkpoint

_SHINGLES_PER_ROW = (
    2048  # Number of a document's shingles that count as one row when sizing tiles.
)


def near_duplicates(
    docs: DataFrame, method: MinHash = MinHash(), tile_rows: int = 256
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Text is split on ASCII whitespace, with A-Z lowercased. ``component_id`` is the lowest id in the
    connected component, and that document is the one kept. Texts that are null or have no words
    are never linked. Rows with a null id are never linked either; they get a null component and
    are kept. Rows that share an id are one document, which can be linked through any of its texts.

    ``tile_rows`` bounds how much one task compares at a time and does not affect the result.

    Texts are never truncated. Empty input returns no rows, and other columns are ignored.
    """
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().cast("binary"))
    texts = texts.toDF("id", "text")
    sketches = checkpoint(_compute_sketches(texts, method))
    linkable = sketches.filter(col("id").isNotNull() & (col("n_shingles") > 0))
    representatives = checkpoint(
        linkable.groupBy("digest", "signature").agg(F.min("id").alias("id"))
    )
    exact_matches = linkable.join(
        representatives.select("digest", col("id").alias("first")), "digest"
    )

    members = checkpoint(_bucket_members(representatives, method))
    profiles = checkpoint(_build_candidate_profiles(texts, members, method))
    clusters = connected_components(_find_pivot_links(members, profiles, method))
    cross_links = _find_cross_cluster_links(
        members, clusters, profiles, method, tile_rows
    )
    clusters = connected_components(
        exact_matches.select("id", "first").union(clusters).union(cross_links)
    )

    return sketches.join(clusters, "id", "left").select(
        col("id").alias("doc_id"),
        "n_shingles",
        coalesce("component", "id").alias("component_id"),
        col("component").isNull().alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Return the rows of ``docs`` that ``near_duplicates`` keeps, with a ``kept`` column added."""
    duplicates = (
        near_duplicates(docs, method).filter(~col("kept")).select("doc_id", "kept")
    )
    flagged = join_lookup(docs, duplicates, [col("doc_id")])
    return flagged.filter(col("kept").isNull()).withColumn("kept", lit(True))


def _compute_sketches(texts: DataFrame, method: MinHash) -> DataFrame:
    def sketch_batch(contents: pa.Array) -> pa.Array:
        chunks = (
            struct_array(
                n_shingles=pa.array([len(shingles) for shingles in shingle_sets]),
                digest=pa.array(
                    [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets]
                ),
                signature=pa.array(method.signatures(shingle_sets)),
            )
            for shingle_sets in iter_chunks(method.shingle_sets(values_of(contents)))
        )
        return pa.concat_arrays(chunks)

    sketch_udf = make_arrow_udf(
        sketch_batch, "n_shingles long, digest binary, signature binary"
    )
    return texts.select("id", sketch_udf("text").alias("sketch")).select(
        "id", "sketch.*"
    )


def _bucket_members(representatives: DataFrame, method: MinHash) -> DataFrame:
    """Return members of non-singleton buckets with the bucket ``size`` and lowest id, ``pivot``."""
    band_bytes = 2 * method.band_rows
    banded = representatives.withColumn(
        "band", explode(sequence(lit(0), lit(method.bands - 1)))
    )
    band_values = substring("signature", col("band") * band_bytes + 1, lit(band_bytes))
    banded = banded.select("band", xxhash64(band_values).alias("bucket"), "id")
    buckets = banded.groupBy("band", "bucket").agg(
        F.min("id").alias("pivot"), count("*").alias("size")
    )
    return banded.join(
        prepare_join_side(buckets.filter(col("size") > 1)), ["band", "bucket"]
    )


def _build_candidate_profiles(
    texts: DataFrame, members: DataFrame, method: MinHash
) -> DataFrame:
    """Return the full shingle set and the signature of each candidate document."""

    def profile_batch(contents: pa.Array) -> pa.Array:
        shingle_sets = list(method.shingle_sets(values_of(contents)))
        return struct_array(
            signature=pa.array(method.signatures(shingle_sets)),
            shingles=pa.array(shingle_sets),
        )

    candidate_ids = prepare_join_side(members.select("id").distinct())
    profile_udf = make_arrow_udf(
        profile_batch, "signature binary, shingles array<long>"
    )
    profiles = texts.join(candidate_ids, "id", "semi").select(
        "id", profile_udf("text").alias("profile")
    )
    return profiles.select("id", "profile.*").filter(size("shingles") > 0)


def _find_pivot_links(
    members: DataFrame, profiles: DataFrame, method: MinHash
) -> DataFrame:
    stages = method.looks()

    def passes_pruning(left: pa.Array, right: pa.Array) -> pa.Array:
        rows = np.arange(len(left))
        signatures = method.matrix(left.to_pylist() + right.to_pylist())
        return pa.array(
            np.isin(
                rows, prune_candidate_pairs(signatures, rows, rows + len(rows), stages)
            )
        )

    def join_profiles(pairs: DataFrame, column: str) -> DataFrame:
        values = profiles.select("id", column)
        pairs = pairs.select("id", "pivot").join(values.toDF("id", "left"), "id")
        return pairs.join(values.toDF("pivot", "right"), "pivot")

    candidates = (
        members.filter(col("id") != col("pivot")).select("id", "pivot").distinct()
    )
    is_plausible = make_arrow_udf(passes_pruning, "boolean")("left", "right")
    pairs_to_verify = join_profiles(candidates, "signature").filter(is_plausible)
    sizes = (
        size(x).cast("long")
        for x in (array_intersect("left", "right"), "left", "right")
    )
    return (
        join_profiles(pairs_to_verify, "shingles")
        .filter(method.is_link(*sizes))
        .select("id", "pivot")
    )


def _find_cross_cluster_links(
    members: DataFrame,
    clusters: DataFrame,
    profiles: DataFrame,
    method: MinHash,
    tile_rows: int,
) -> DataFrame:
    """Find links between different clusters that the pivot comparisons missed."""
    bucket = ["band", "bucket"]
    unresolved = members.filter((col("size") > 2) & (col("id") != col("pivot")))
    unresolved = unresolved.join(clusters, "id", "left").select(
        *bucket, "id", coalesce("component", "id").alias("component")
    )
    spans_clusters = F.min("component") < F.max("component")
    mixed_buckets = (
        unresolved.groupBy(bucket).agg(spans_clusters.alias("mixed")).filter("mixed")
    )
    unresolved = checkpoint(
        unresolved.join(prepare_join_side(mixed_buckets), bucket, "semi")
    )

    unresolved_profiles = profiles.join(
        prepare_join_side(unresolved.select("id", "component").distinct()), "id"
    )
    candidates = unresolved.join(
        prepare_join_side(_filter_by_shared_shingles(unresolved_profiles, method)), "id"
    )
    tiled = _tiles(candidates, bucket, tile_rows).join(profiles, "id")
    stages = method.looks()
    return flat_map_groups(
        tiled.select(
            *bucket, "low", "high", "id", "component", "chunk", "signature", "shingles"
        ),
        [*bucket, "low", "high"],
        lambda key, rows: _find_links_in_tile(key, rows, method, stages),
        "id long, other long",
    )


def _filter_by_shared_shingles(profiles: DataFrame, method: MinHash) -> DataFrame:
    """Return the id and tile ``weight`` of documents sharing enough shingles with other clusters.

    This avoids pairwise comparison of texts that have only boilerplate in common.
    """
    shingles = profiles.select(
        "id",
        "component",
        size("shingles").alias("size"),
        explode("shingles").alias("shingle"),
    )
    is_shared = F.min("component") < F.max("component")
    shared_shingles = (
        shingles.groupBy("shingle").agg(is_shared.alias("shared")).filter("shared")
    )
    return (
        shingles.join(
            prepare_join_side(shared_shingles.select("shingle")), "shingle", "semi"
        )
        .groupBy("id")
        .agg(count("*").alias("n_shared"), F.min("size").cast("long").alias("size"))
        .filter(100 * col("n_shared") >= method.percent * col("size"))
        .select("id", ceil(col("size") / _SHINGLES_PER_ROW).alias("weight"))
    )


def _tiles(members: DataFrame, bucket: list[str], tile_rows: int) -> DataFrame:
    """Hash-partition each bucket into chunks and replicate each member to its chunk's tiles.

    A tile is a pair of chunks (``low``, ``high``). The last chunks are reserved for the bucket's
    largest cluster and are never paired with each other.
    """
    weights = members.groupBy(*bucket, "component").agg(F.sum("weight").alias("weight"))
    largest = F.max(struct("weight", "component"))
    layout = weights.groupBy(bucket).agg(
        largest["component"].alias("largest"),
        ceil((F.sum("weight") - largest["weight"]) / tile_rows).alias("outer"),
        ceil(largest["weight"] / tile_rows).alias("inner"),
    )
    n_outer = col("outer")
    n_inner = col("inner")
    id_hash = xxhash64("id")
    in_largest = col("component") == col("largest")
    chunk = when(in_largest, n_outer + pmod(id_hash, n_inner)).otherwise(
        pmod(id_hash, n_outer)
    )
    paired_chunks = sequence(
        lit(0), when(in_largest, n_outer).otherwise(n_outer + n_inner) - 1
    )
    return (
        members.join(prepare_join_side(layout.filter(n_outer > 0)), bucket)
        .select(
            *bucket,
            "id",
            "component",
            chunk.alias("chunk"),
            explode(paired_chunks).alias("to")
        )
        .withColumns({"low": least("chunk", "to"), "high": greatest("chunk", "to")})
    )


def _find_links_in_tile(
    key: tuple, rows: list, method: MinHash, stages: list
) -> Iterator[tuple]:
    band, _, low, high = key
    ids, clusters, chunks, signatures, shingles = zip(*rows)
    clusters = np.array(clusters)
    chunks = np.array(chunks)
    signatures = method.matrix(signatures)
    pair_mask = (clusters[:, None] < clusters) & (
        (chunks[:, None] != chunks) | (low == high)
    )
    left, right = np.nonzero(pair_mask)
    remaining = prune_candidate_pairs(signatures, left, right, stages)
    left, right = left[remaining], right[remaining]

    # Skip pairs that also collide in an earlier band, since they are handled there.
    earlier_bands = signatures[:, : band * method.band_rows].reshape(
        len(rows), band, method.band_rows
    )
    is_new = ~(earlier_bands[left] == earlier_bands[right]).all(axis=2).any(axis=1)
    for a, b in zip(left[is_new].tolist(), right[is_new].tolist()):
        if clusters[a] == clusters[b]:
            continue
        if method.is_link(
            len(set(shingles[a]).intersection(shingles[b])),
            len(shingles[a]),
            len(shingles[b]),
        ):
            clusters[clusters == clusters[b]] = clusters[a]
            yield ids[a], ids[b]
