"""Near-duplicate embedding detection using random-projection LSH and sorted neighbourhood search.

Each pass hashes a vector to a key made of the signs of its random hyperplane projections. Similar
vectors tend to share a long key prefix and sort close together, so each vector is compared only
with its neighbours in a sliding window. Pairs that meet the exact cosine similarity threshold in
any pass are linked and merged into connected components.

In dense regions, more vectors share a key prefix than fit in a window. In these oversized ranges,
all pairs not already in the same component are also compared. A qualifying pair is therefore merged
whenever its key prefixes match, and the probability of that depends only on its angle.

The vectors of a label may be anisotropic (concentrated in one direction), which would make every
range oversized. Such a label is mean-centred before hashing to spread its vectors evenly. Centring
widens the angle between similar vectors, so the label gets more passes, and the few vectors near
the centroid are compared with all the others.

No step enumerates all neighbours of a vector in a large group, so exact link counts are computed
afterwards within each component.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from waybill.llm.arrays import to_list_array, find_component_labels
from waybill.operators.components import connected_components
from waybill.operators.joins import prepare_for_skew_join
from waybill.operators.sequences import assign_ids
from waybill.session import materialize, get_shuffle_partitions

KEY_BITS = 64

_KEY_RANGE_COLUMNS = ["pass", "group", "prefix"]
# A label is treated as anisotropic if the expected size of a vector's key range exceeds this many windows.
_ONE_SIDED_WINDOWS = 4
# Distances from a label's centroid are bucketed into concentric rings of this width.
_RING_WIDTH = 1 / 256


@dataclass(frozen=True)
class ProjectionSettings:
    """Cosine similarity threshold and LSH search parameters.

    The number of passes is chosen so that a pair exactly at the threshold is compared with probability
    at least `recall`, regardless of the data distribution. A task compares `block_rows` vectors at a
    time, and `passes_per_shuffle` passes are batched into each shuffle.
    """

    threshold: float = 0.93
    window: int = 256
    recall: float = 0.999
    block_rows: int = 2_048
    passes_per_shuffle: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.recall < 1
            and 0 < self.window <= self.block_rows
        ):
            raise ValueError(
                "The threshold and the recall must lie between 0 and 1, and a window must fit a block"
            )

    def prefix_bits(self, group_size: int) -> int:
        """Return the key prefix length that splits a uniformly distributed group into ranges that fit a window."""
        return math.ceil(math.log2(max(group_size / self.window, 1)))

    def passes(self, group_size: int) -> int:
        """Return the number of passes needed for a pair at the threshold to share a prefix with probability `recall`."""
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** self.prefix_bits(
            group_size
        )
        return (
            1
            if collision_prob == 1
            else math.ceil(math.log1p(-self.recall) / math.log1p(-collision_prob))
        )


def _to_unit_vectors(table: pa.Table) -> np.ndarray:
    """Return the embeddings as an L2-normalised float64 matrix. All must have the same dimension."""
    values = pc.list_flatten(table["embedding"]).to_numpy().astype(np.float64)
    return values.reshape(len(table), -1) / table["norm"].to_numpy()[:, None]


def _prepare_vectors(embeddings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add a `row` id, L2 `norm` and blocking key `group`. Return all rows and the subset valid for comparison."""
    norm = F.aggregate("embedding", F.lit(0.0), lambda acc, x: F.hypot(acc, x))
    group = F.concat(
        F.size("embedding").cast("string"), F.lit(":"), F.col("label").cast("string")
    )
    annotated = embeddings.select(
        "vec_id", "embedding", group.alias("group"), norm.alias("norm")
    )
    all_rows = materialize(annotated.withColumn("row", F.monotonically_increasing_id()))
    # Spark orders NaN above infinity, so the upper bound also excludes NaN norms.
    return all_rows, all_rows.filter(
        F.col("group").isNotNull() & (F.col("norm") > 0) & (F.col("norm") < math.inf)
    )


def _compute_centroids(vectors: DataFrame, group_col: str) -> DataFrame:
    """Compute the mean of the unit vectors (`centre`), its `centre_norm` and the row count (`size`) per group."""
    return (
        vectors.select(
            group_col, "norm", F.posexplode("embedding").alias("axis", "value")
        )
        .groupBy(group_col, "axis")
        .agg(
            F.avg(F.col("value") / F.col("norm")).alias("value"),
            F.count("*").alias("size"),
        )
        .groupBy(group_col)
        .agg(
            F.sort_array(F.collect_list(F.struct("axis", "value")))["value"].alias(
                "centre"
            ),
            F.sqrt(F.sum(F.col("value") ** 2)).alias("centre_norm"),
            F.max("size").alias("size"),
        )
    )


def _dot_with_centroid() -> Column:
    """Return the dot product of a row's unit vector and its `centre`."""
    products = F.zip_with(
        "embedding", "centre", lambda x, mean: x / F.col("norm") * mean
    )
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def _ring_index() -> Column:
    """Bucket the Euclidean distance between a row's unit vector and its `centre` by `_RING_WIDTH`."""
    squared_distance = 1 - 2 * _dot_with_centroid() + F.col("centre_norm") ** 2
    return F.floor(F.sqrt(F.greatest(squared_distance, F.lit(0.0))) / _RING_WIDTH)


def _select_groups_to_center(
    vectors: DataFrame, max_group_size: int, settings: ProjectionSettings
) -> DataFrame:
    """Return the groups that need fewer comparisons when mean-centred, with their required `passes`.

    At most `window` vectors lie inside `first_ring`, and `core_size` counts the rest. The ring's radius
    bounds the angle between two linked core vectors after centring, which determines the number of passes.
    """
    prefix_bits = settings.prefix_bits(max_group_size)
    window_size = settings.window

    def collision_probability(angle: Column) -> Column:
        return (1 - angle / math.pi) ** prefix_bits

    # The mean cosine similarity within a group equals the squared norm of its centroid.
    range_size = F.col("size") * collision_probability(
        F.acos(F.least(F.col("centre_norm") ** 2, F.lit(1.0)))
    )
    anisotropic = materialize(
        _compute_centroids(vectors, "group").filter(
            range_size > _ONE_SIDED_WINDOWS * window_size
        )
    )
    ring_counts = (
        vectors.join(anisotropic, "group")
        .groupBy("group", _ring_index().alias("ring"))
        .count()
    )
    outer_rings = (
        ring_counts.withColumn(
            "enclosed", F.sum("count").over(Window.partitionBy("group").orderBy("ring"))
        )
        .filter(F.col("enclosed") > window_size)
        .groupBy("group")
        .agg(F.min("ring").alias("first_ring"), F.sum("count").alias("core_size"))
    )
    half_chord = F.lit(math.sqrt((1 - settings.threshold) / 2))
    max_angle = 2 * F.asin(
        F.least(F.try_divide(half_chord, F.col("first_ring") * _RING_WIDTH), F.lit(1.0))
    )
    num_passes = F.try_divide(
        F.lit(math.log1p(-settings.recall)), F.log1p(-collision_probability(max_angle))
    )
    is_cheaper = 2 * window_size * num_passes < (
        window_size + range_size
    ) * settings.passes(max_group_size)
    return materialize(
        anisotropic.join(outer_rings, "group")
        .filter(is_cheaper)
        .withColumn("passes", F.ceil(num_passes))
    )


def _compute_sort_positions(
    vectors: DataFrame, max_passes: int, seed: int
) -> DataFrame:
    """Compute each vector's LSH `key` and sort `position` for each `pass`.

    The `passes` column gives each vector's pass count, up to `max_passes`. Keys are sorted without
    their embeddings, and ties are broken by a hash.
    """

    @F.arrow_udf("array<long>")
    def compute_lsh_keys(embeddings: pa.Array) -> pa.Array:
        keys = np.zeros((len(embeddings), max_passes), np.int64)
        dimensions = pc.list_value_length(embeddings).to_numpy()
        for dimension in np.unique(dimensions):
            mask = dimensions == dimension
            matrix = embeddings.filter(mask).flatten().to_numpy().reshape(-1, dimension)
            for pass_index in range(max_passes):
                hyperplanes = np.random.default_rng([seed, pass_index]).standard_normal(
                    (dimension, KEY_BITS)
                )
                keys[mask, pass_index] = np.packbits(matrix @ hyperplanes > 0).view(
                    ">i8"
                )
        return to_list_array(keys.ravel(), np.full(len(keys), max_passes))

    lsh_keys = F.slice(compute_lsh_keys("embedding"), 1, F.col("passes").cast("int"))
    keyed = materialize(
        vectors.select("row", "vec_id", "group", lsh_keys.alias("keys"))
    )
    entries = keyed.select(
        "row", "vec_id", "group", F.posexplode("keys").alias("pass", "key")
    )
    sort_key = F.struct("pass", "group", "key", F.xxhash64("pass", "vec_id"), "row")
    return assign_ids(entries, "position", sort_key).select(
        "row", "pass", "group", "key", "position"
    )


def _find_window_links(
    vectors: DataFrame, positions: DataFrame, settings: ProjectionSettings
) -> DataFrame:
    """Compare each vector with the next `window` vectors in sort order. Return enough edges to preserve connectivity."""

    def compare_neighbours(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        group_codes = (
            block["group"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        ids = block["row"].to_numpy()
        roots = ids.copy()
        for start, stop in pairwise(
            [0, *(np.flatnonzero(np.diff(group_codes)) + 1), len(block)]
        ):
            unit_vectors = _to_unit_vectors(block[start:stop])
            pairs = []
            for offset in range(0, len(unit_vectors), settings.window):
                cosines = (
                    unit_vectors[offset : offset + settings.window]
                    @ unit_vectors[offset : offset + 2 * settings.window].T
                )
                pairs.append(
                    offset
                    + np.argwhere(
                        np.triu(
                            np.tril(cosines >= settings.threshold, settings.window), 1
                        )
                    )
                )
            roots[start:stop] = ids[start:stop][
                find_component_labels(len(unit_vectors), *np.concatenate(pairs).T)
            ]
        return pa.table({"source": ids[roots != ids], "target": roots[roots != ids]})

    # Blocks overlap: the last window of each block is replicated at the start of the next.
    first_block, last_block = (
        F.floor((F.col("position") + shift) / settings.block_rows)
        for shift in (0, settings.window)
    )
    return materialize(
        positions.select("row", "position")
        .join(vectors.drop("vec_id"), "row")
        .withColumn("block", F.explode(F.sequence(first_block, last_block)))
        .groupBy("block")
        .applyInArrow(compare_neighbours, "source long, target long")
    )


def _group_into_tiles(
    members: DataFrame, group_cols: list[str], block_rows: int
) -> GroupedData:
    """Split each group of vectors into tiles, each pairing a block of probes (`is_probe`) with a block of targets.

    `members` must include each group's `size` and `core_size`. Every vector is a target, and those not
    `in_core` are also probes. Each probe-target pair within a group appears in exactly one tile.
    """
    num_probe_blocks = F.ceil((F.col("size") - F.col("core_size")) / block_rows)
    num_target_blocks = F.ceil(F.col("size") / block_rows)

    def hash_to_block(num_blocks: Column) -> Column:
        return F.pmod(F.xxhash64("row"), num_blocks) + 1

    def explode_blocks(num_blocks: Column) -> Column:
        return F.explode(F.sequence(F.lit(1), num_blocks))

    columns = dict.fromkeys(
        [*group_cols, "label", "row", "in_core", "embedding", "norm"]
    )
    tile_cols = [*group_cols, "probe_block", "target_block"]
    probes = members.filter(~F.col("in_core")).select(
        *columns,
        hash_to_block(num_probe_blocks).alias("probe_block"),
        explode_blocks(num_target_blocks).alias("target_block"),
    )
    targets = members.filter(num_probe_blocks > 0).select(
        *columns,
        explode_blocks(num_probe_blocks).alias("probe_block"),
        hash_to_block(num_target_blocks).alias("target_block"),
    )
    return (
        probes.withColumn("is_probe", F.lit(True))
        .union(targets.withColumn("is_probe", F.lit(False)))
        .repartition(get_shuffle_partitions(members.sparkSession), *tile_cols)
        .groupBy(*tile_cols)
    )


def _find_oversized_ranges(
    positions: DataFrame, labels: DataFrame, prefix_bits: int, window_size: int
) -> DataFrame:
    """Return the rows in key ranges that exceed the sliding window and contain multiple components.

    A range's core is its largest component. Core members need not be compared with each other, so
    the cost of a large duplicate group is linear in its size.
    """
    entries = positions.join(labels, "row", "left").select(
        "row",
        "pass",
        "group",
        F.shiftright("key", KEY_BITS - prefix_bits).alias("prefix"),
        F.coalesce("label", "row").alias("label"),
    )
    oversized_ranges = materialize(
        entries.groupBy(*_KEY_RANGE_COLUMNS, "label")
        .count()
        .groupBy(*_KEY_RANGE_COLUMNS)
        .agg(
            F.sum("count").alias("size"),
            F.max("count").alias("core_size"),
            F.max_by("label", "count").alias("core"),
        )
        .filter(
            (F.col("size") > window_size + 1) & (F.col("core_size") < F.col("size"))
        )
    )
    return materialize(
        entries.join(oversized_ranges, _KEY_RANGE_COLUMNS).withColumn(
            "in_core", F.col("label") == F.col("core")
        )
    )


def _find_tile_links(
    members: DataFrame, group_cols: list[str], settings: ProjectionSettings
) -> DataFrame:
    """Compare each non-core vector with the rest of its group. Return enough edges to merge linked components."""

    def link_components(tile: pa.Table) -> pa.Table:
        unit_vectors = _to_unit_vectors(tile)
        is_probe = tile["is_probe"].to_numpy()
        labels, label_codes = np.unique(tile["label"].to_numpy(), return_inverse=True)
        probe_codes = label_codes[is_probe]
        target_codes = label_codes[~is_probe]
        is_similar = (
            unit_vectors[is_probe] @ unit_vectors[~is_probe].T >= settings.threshold
        )
        left, right = np.nonzero(is_similar & (probe_codes[:, None] != target_codes))
        roots = labels[
            find_component_labels(len(labels), probe_codes[left], target_codes[right])
        ]
        return pa.table(
            {"source": labels[roots != labels], "target": roots[roots != labels]}
        )

    tiles = _group_into_tiles(members, group_cols, settings.block_rows)
    return materialize(tiles.applyInArrow(link_components, "source long, target long"))


def _build_lsh_index(
    vectors: DataFrame, max_group_size: int, settings: ProjectionSettings
) -> tuple[DataFrame, int, list[DataFrame]]:
    """Return the sort positions, the number of passes, and links for vectors too near a centroid to hash reliably."""
    base_passes = settings.passes(max_group_size)
    may_need_centring = max_group_size > _ONE_SIDED_WINDOWS * settings.window
    centred_groups = (
        _select_groups_to_center(vectors, max_group_size, settings)
        if may_need_centring
        else None
    )
    uncentred = vectors.withColumn("passes", F.lit(base_passes))
    if centred_groups is None or centred_groups.isEmpty():
        return (
            _compute_sort_positions(uncentred, base_passes, settings.seed),
            base_passes,
            [],
        )

    with_centroids = vectors.join(centred_groups, "group")
    residual = F.zip_with(
        "embedding", "centre", lambda x, mean: x / F.col("norm") - mean
    )
    lsh_input = with_centroids.withColumn("embedding", residual).select(
        *uncentred.columns
    )
    lsh_input = lsh_input.unionByName(
        uncentred.join(centred_groups, "group", "left_anti")
    )
    max_passes = max(base_passes, centred_groups.agg(F.max("passes")).first()[0])
    members = with_centroids.withColumns(
        {"label": F.col("row"), "in_core": _ring_index() >= F.col("first_ring")}
    )
    return (
        _compute_sort_positions(lsh_input, max_passes, settings.seed),
        max_passes,
        [_find_tile_links(members, ["group"], settings)],
    )


def _mark_cores(members: DataFrame, threshold: float) -> DataFrame:
    """Add `in_core`, flagging vectors within half the threshold angle of their component's centroid.

    By the triangle inequality, any two such vectors are linked.
    """
    min_cosine = math.cos(math.acos(threshold) / 2) + 1e-9
    in_core = _dot_with_centroid() > min_cosine * F.col("centre_norm")
    with_centroids = members.join(
        prepare_for_skew_join(_compute_centroids(members, "label")), "label", "left"
    )
    return materialize(
        with_centroids.select(*members.columns, in_core.alias("in_core"))
    )


def _count_non_core_links(
    members: DataFrame, settings: ProjectionSettings
) -> DataFrame:
    """Count `links` per `row`, excluding core-to-core links, by blockwise comparison within each component.

    `members` must include each component's `size` and `core_size`. Only non-core vectors are probes,
    so a component that lies entirely in its core needs no comparisons, regardless of size.
    """

    def count_links(tile: pa.Table) -> pa.Table:
        unit_vectors = _to_unit_vectors(tile)
        link_counts = np.zeros(len(tile), np.int64)
        ids, is_probe, in_core = (
            tile[name].to_numpy() for name in ("row", "is_probe", "in_core")
        )
        is_linked = (
            unit_vectors[is_probe] @ unit_vectors[~is_probe].T >= settings.threshold
        ) & (ids[is_probe, None] != ids[~is_probe])
        link_counts[is_probe], link_counts[~is_probe] = (
            is_linked.sum(axis=1),
            is_linked.sum(axis=0) * in_core[~is_probe],
        )
        return pa.table(
            {"row": ids[link_counts > 0], "links": link_counts[link_counts > 0]}
        )

    return (
        _group_into_tiles(members, ["label"], settings.block_rows)
        .applyInArrow(count_links, "row long, links long")
        .groupBy("row")
        .agg(F.sum("links").alias("links"))
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame, settings: ProjectionSettings = ProjectionSettings()
) -> DataFrame:
    """Link `embeddings` (`vec_id`, `embedding`, `label`) that share a label and meet the cosine similarity threshold.

    Returns one row per input row: `vec_id`, `n_links` (the number of directly linked rows),
    `component_id` (the minimum id in its connected component, including its own) and `kept` (true
    when the two ids are equal). There are no false-positive links, and counts are exact within a
    component. A link that is the only bridge between two components can be missed; see `ProjectionSettings`.

    A row has no links if its label is null, or its vector is null, empty or zero or contains a
    null or non-finite element. Vectors of different dimensions never link. Duplicate rows link to
    each other and get the same `kept` value. A row with a null id links normally but is ignored when
    choosing the component id. Other columns are ignored, and empty input returns no rows.
    """
    all_rows, vectors = _prepare_vectors(embeddings)
    max_group_size = (
        vectors.groupBy("group").count().agg(F.max("count")).first()[0] or 0
    )
    positions, num_passes, links = _build_lsh_index(vectors, max_group_size, settings)
    batch_size = settings.passes_per_shuffle
    batch_filters = [
        F.col("pass").between(start, start + batch_size - 1)
        for start in range(0, num_passes, batch_size)
    ]
    links += [
        _find_window_links(vectors, positions.filter(in_batch), settings)
        for in_batch in batch_filters
    ]
    labels = connected_components(reduce(DataFrame.union, links)).withColumnRenamed(
        "node", "row"
    )

    if max_group_size > settings.window + 1:
        oversized = _find_oversized_ranges(
            positions, labels, settings.prefix_bits(max_group_size), settings.window
        )
        oversized = oversized.join(vectors.select("row", "embedding", "norm"), "row")
        links = [
            _find_tile_links(oversized.filter(in_batch), _KEY_RANGE_COLUMNS, settings)
            for in_batch in batch_filters
        ]
        missed_links = reduce(DataFrame.union, links)
        if not missed_links.isEmpty():
            known_links = labels.select(
                F.col("row").alias("source"), F.col("label").alias("target")
            )
            labels = connected_components(
                known_links.union(missed_links)
            ).withColumnRenamed("node", "row")

    members = _mark_cores(vectors.join(labels, "row"), settings.threshold)
    component_stats = members.groupBy("label").agg(
        F.count("*").alias("size"),
        F.count_if("in_core").alias("core_size"),
        F.min("vec_id").alias("lowest_id"),
    )
    members = members.join(materialize(component_stats), "label")
    core_link_count = F.when(F.col("in_core"), F.col("core_size") - 1).otherwise(0)
    component_id = F.coalesce("lowest_id", "vec_id").cast("long")
    return (
        all_rows.join(
            members.select("row", "lowest_id", "in_core", "core_size"), "row", "left"
        )
        .join(_count_non_core_links(members, settings), "row", "left")
        .select(
            "vec_id",
            (core_link_count + F.coalesce("links", F.lit(0))).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        )
    )


def estimate_link_recall(
    embeddings: DataFrame,
    results: DataFrame,
    sample_every: int = 20,
    settings: ProjectionSettings = ProjectionSettings(),
) -> float:
    """Estimate the link recall of `results` from `find_near_duplicate_vectors`. Return 1 if there are no true links.

    Rows whose `vec_id` is divisible by `sample_every` are the queries. Each is compared blockwise with all
    rows of the same label. Invalid vectors have no links, and a row with a null id is never a query.
    """
    is_query = F.coalesce(F.col("vec_id") % sample_every == 0, F.lit(False))
    vectors = _prepare_vectors(embeddings)[1].withColumns(
        {"label": F.col("group"), "in_core": ~is_query}
    )
    group_sizes = vectors.groupBy("label").agg(
        F.count("*").alias("size"), F.count_if("in_core").alias("core_size")
    )
    link_counts = _count_non_core_links(
        vectors.join(materialize(group_sizes), "label"), settings
    )
    true_link_count = (
        link_counts.join(vectors.filter(is_query), "row", "left_semi")
        .agg(F.sum("links"))
        .first()[0]
    )
    return (
        results.filter(is_query).agg(F.sum("n_links")).first()[0] / true_link_count
        if true_link_count
        else 1.0
    )


def near_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to a near-duplicate group, linking same-label pairs with cosine similarity >= 0.93."""
    return find_near_duplicate_vectors(
        spark.read.parquet(f"{data_dir}/embeddings.parquet")
    )
