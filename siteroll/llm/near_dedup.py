"""Near-duplicate clustering with a chosen-path similarity join over MinHash sketches.

Documents are first deduplicated by shingle set. The representatives are routed down several
independent trees (see ``chosen_path``), a few levels per shuffle. A node that fits in one task
becomes a leaf, where sketches are compared pairwise; larger nodes are split further. Candidate
pairs from the sketches are pruned with parity maps and verified on the full shingle sets, so there
are no false positives. Clusters are the connected components of the verified pairs.

A large cluster of near duplicates would never split into small nodes, and has a quadratic number of
similar pairs. To handle this skew, a cheap first pass over two trees assigns each set a *label*
(its cluster so far), and sets that share a label are never compared again. A node dominated by one
cluster is not split further. Only its few *outliers* (sets outside that cluster) are compared with
the rest of the node, in tiles.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siteroll.graph.components import connected_components
from siteroll.llm.chosen_path import (
    MAX_STEPS,
    TOKEN_DTYPE,
    SKETCH_SIZE,
    JaccardSimilarity,
    parity_map,
)
from siteroll.llm.corpus import (
    filter_kept_documents,
    read_table,
    select_texts,
    working_tables,
)
from siteroll.llm.skew import (
    PROBE_SAMPLING_FACTOR,
    join_skewed_groups,
    with_group_totals,
)
from siteroll.llm.words import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    get_text_buffers,
    split_text_batches,
)
from siteroll.operators.joins import (
    broadcast_if_small,
    is_broadcastable,
    build_key_filter,
)
from siteroll.storage.scratch import CheckpointFn, materialize

# A node is a leaf if its total weight is at most LEAF_WEIGHT. A set's weight is its shingle count,
# with a floor of MIN_WEIGHT, which bounds both a leaf's size in bytes and its number of pairs.
LEAF_WEIGHT, MIN_WEIGHT = 500_000, 1_000
_FIRST_PASS_TREES = 2
# If a node's outliers fit in this many leaves, tiled comparison is cheaper than splitting it.
_TILED_LEAVES = 4


def similarity_classes(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    carry: Sequence[str] = (),
    leaf_weight: int = LEAF_WEIGHT,
) -> DataFrame:
    """Assign each document to a near-duplicate cluster.

    Returns ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and the ``carry`` columns for
    every input row, including duplicate rows. ``component_id`` is the smallest id in the connected
    component of similar texts, and the row with that id is marked ``kept``.

    Texts are tokenized on ASCII whitespace, with A-Z lowercased, and are never truncated. The
    similarity threshold is inclusive. Null texts and texts without words never match.

    Clusters are identified by id, so different texts that share an id may merge their clusters. A
    row with a null id only joins the cluster of an identical shingle set, and is kept otherwise.
    Other columns are ignored regardless of name, and empty input gives an empty result.
    """
    texts = select_texts(docs, carry)
    sketch_fields = StructType.fromDDL(
        "n_shingles long, set_digest binary, sketch binary, parity binary"
    )
    schema = StructType([*texts.drop("text").schema, *sketch_fields])
    with working_tables(docs.sparkSession, "near-duplicates") as save:
        sketched_docs = save(
            texts.mapInArrow(partial(_compute_sketches, similarity=similarity), schema)
        )
        distinct_sets = save(
            sketched_docs.filter("n_shingles > 0 AND doc_id IS NOT NULL")
            .groupBy("set_digest", "n_shingles", "sketch", "parity")
            .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("group_size"))
        )
        labels = _SimilarityJoin(
            texts, distinct_sets, similarity, leaf_weight, save
        ).labels()
        agg_exprs = F.min("doc_id").alias("first_id"), F.count("*").alias("group_size")
        canonical_ids = join_skewed_groups(
            labels, save(labels.groupBy("label").agg(*agg_exprs)), ["label"]
        )
        clusters = save(
            distinct_sets.join(
                canonical_ids.select("doc_id", "first_id"), "doc_id", "left"
            )
            .filter("group_size > 1 OR first_id IS NOT NULL")
            .select(
                "set_digest",
                "group_size",
                F.coalesce("first_id", "doc_id").alias("first_id"),
            )
        )
        component_id = F.coalesce("first_id", "doc_id")
        sketched_docs = sketched_docs.drop("sketch", "parity")
        result = join_skewed_groups(
            sketched_docs, clusters, ["set_digest"], "left"
        ).select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
            *carry,
        )
        return materialize(result, "similarity-classes")


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row that ``similarity_classes`` selects per cluster."""
    return filter_kept_documents(
        docs, partial(similarity_classes, similarity=similarity)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using word bigrams and a Jaccard threshold of 0.8."""
    return similarity_classes(
        read_table(spark, data_dir, "documents"), JaccardSimilarity(shingle_words=2)
    )


class _SimilarityJoin:
    """Multi-pass similarity self-join.

    A *member* row has ``node``, ``doc_id``, ``label`` and ``weight`` columns.
    """

    def __init__(
        self,
        texts: DataFrame,
        sets: DataFrame,
        similarity: JaccardSimilarity,
        leaf_weight: int,
        save: CheckpointFn,
    ):
        self._texts = texts.select("doc_id", "text")
        self._summaries = sets.select("doc_id", "n_shingles", "sketch", "parity")
        self._sets = self._summaries.drop("parity")
        self._similarity = similarity
        self._leaf = leaf_weight
        self._save = save
        self._links: list[DataFrame] = []
        self._labels: DataFrame | None = None

    def labels(self) -> DataFrame:
        """Run the join and return the ``doc_id`` and cluster ``label`` of every matched set."""
        roots = self._similarity.roots()
        first_pass = self._step(
            self._sets.withColumn("nodes", F.lit(roots[:_FIRST_PASS_TREES]))
        )
        self._link(_assign_tiles(first_pass, self._slice("node_weight")))

        frontier = self._sets.withColumn("nodes", F.lit(roots))
        tile_dfs = []
        skewed_dfs = []
        for step in range(1, MAX_STEPS + 1):
            members = self._step(frontier)
            tile_dfs.append(
                _assign_tiles(members.filter(F.col("node_weight") <= self._leaf))
            )
            oversized = members.filter(F.col("node_weight") > self._leaf)
            if oversized.isEmpty():
                break
            oversized = self._save(self._with_main_class(oversized))
            should_stop = (F.col("outside") <= _TILED_LEAVES * self._leaf) | F.lit(
                step == MAX_STEPS
            )
            # Nodes with the same dominant cluster overlap heavily, so merge them.
            skewed_dfs.append(
                oversized.filter(should_stop).withColumn(
                    "node", F.xxhash64("main_label")
                )
            )
            to_split = oversized.filter(~should_stop)
            dense_members = to_split.filter(F.col("inside") > self._leaf)
            if to_split.isEmpty():
                break
            if not dense_members.isEmpty():
                self._link(self._sample_tiles(dense_members))
            nodes = to_split.groupBy("doc_id").agg(F.collect_set("node").alias("nodes"))
            frontier = self._sets.join(nodes, "doc_id")
        if skewed_dfs:
            tile_dfs.append(
                self._exhaustive_tiles(reduce(DataFrame.unionByName, skewed_dfs))
            )
        self._link(reduce(DataFrame.unionByName, tile_dfs))
        return self._labels

    def _labelled(self, sets: DataFrame) -> DataFrame:
        if self._labels is None:
            return sets.withColumn("label", F.col("doc_id"))
        labelled = sets.join(self._labels, "doc_id", "left")
        return labelled.withColumn("label", F.coalesce("label", "doc_id"))

    def _step(self, frontier: DataFrame) -> DataFrame:
        """Descend one step and return the members of multi-label nodes, with ``node_weight``."""
        descend = partial(_descend, similarity=self._similarity)
        schema = "node long, doc_id long, label long, weight long"
        sampled_frontier = frontier.filter(
            F.xxhash64("doc_id", "sketch") % PROBE_SAMPLING_FACTOR == 0
        )
        members = self._labelled(frontier).mapInArrow(descend, schema)
        sampled_members = sampled_frontier.withColumn(
            "label", F.col("doc_id")
        ).mapInArrow(descend, schema)
        agg_exprs = {
            "node_weight": F.sum("weight"),
            "low": F.min("label"),
            "high": F.max("label"),
        }
        multi_label = with_group_totals(
            members, sampled_members, "node", agg_exprs, self._save
        ).filter("low < high")
        return self._save(multi_label.drop("low", "high"))

    def _with_main_class(self, members: DataFrame) -> DataFrame:
        """Add each node's dominant cluster by weight as ``main_label``.

        ``inside`` is that cluster's weight in the node, and ``outside`` is the remaining weight.
        """
        members = members.select("node", "doc_id", "label", "weight")
        agg_exprs = F.sum("weight").alias("weight"), F.count("*").alias("sets")
        dominant = F.max(F.struct("weight", "label"))
        node_stats = (
            members.groupBy("node", "label")
            .agg(*agg_exprs)
            .groupBy("node")
            .agg(
                dominant.label.alias("main_label"),
                dominant.weight.alias("inside"),
                (F.sum("weight") - dominant.weight).alias("outside"),
                F.sum("sets").alias("group_size"),
            )
        )
        return join_skewed_groups(members, self._save(node_stats), ["node"]).drop(
            "group_size"
        )

    def _slices(self, weight: str) -> Column:
        return F.greatest(F.ceil(F.col(weight) / self._leaf), F.lit(1))

    def _slice(self, weight: str) -> Column:
        return F.pmod(F.xxhash64("node", "doc_id"), self._slices(weight))

    def _sample_tiles(self, members: DataFrame) -> DataFrame:
        """Pair each outlier slice with one slice of the dominant cluster.

        This is enough to merge most outliers into that cluster.
        """
        is_dominant = F.col("label") == F.col("main_label")
        slice_id = F.when(is_dominant, self._slice("inside")).otherwise(
            self._slice("outside")
        )
        return _assign_tiles(
            members.filter(slice_id < self._slices("outside")), slice_id
        )

    def _exhaustive_tiles(self, members: DataFrame) -> DataFrame:
        """Pair each outlier slice with every other slice, covering all unresolved pairs."""
        distinct_members = self._save(
            members.select("node", "doc_id", "label", "weight").distinct()
        )
        is_dominant = F.col("label") == F.col("main_label")
        n_outlier_slices = self._slices("outside")
        slice_id = F.when(
            is_dominant, n_outlier_slices + self._slice("inside")
        ).otherwise(self._slice("outside"))
        n_paired_slices = F.when(is_dominant, n_outlier_slices).otherwise(
            n_outlier_slices + self._slices("inside")
        )
        paired = (
            self._with_main_class(distinct_members)
            .withColumn("own", slice_id)
            .withColumn("other", F.explode(F.sequence(F.lit(0), n_paired_slices - 1)))
            .filter("own != other")
        )
        return _assign_tiles(
            paired, F.least("own", "other"), F.greatest("own", "other")
        )

    def _pooled(self, groups: DataFrame) -> DataFrame:
        """Merge candidate groups and return the ``group``, ``doc_id`` and ``label`` rows to verify.

        Different trees produce overlapping groups. Groups with the same first member are merged if
        the result fits in a task, so a full set is shuffled a few times rather than once per tree.
        """
        first_doc_id = F.col("members.doc_id")[0]
        group_id = F.xxhash64("members")
        keyed_groups = groups.withColumns(
            {"first": first_doc_id, "group": group_id}
        ).repartition("first")
        row_number = F.row_number().over(
            Window.partitionBy("first", "doc_id").orderBy("group")
        )
        weight = F.when(row_number == 1, F.greatest("n_shingles", F.lit(MIN_WEIGHT)))
        fits_in_task = (
            F.sum("weight").over(Window.partitionBy("first")) <= 2 * self._leaf
        )
        return (
            keyed_groups.select("first", "group", F.inline("members"))
            .withColumn("weight", weight)
            .withColumn(
                "group", F.when(fits_in_task, F.col("first")).otherwise(F.col("group"))
            )
            .dropDuplicates(["first", "group", "doc_id"])
            .select("group", "doc_id", "label")
        )

    def _with_full_sets(self, candidates: DataFrame) -> DataFrame:
        """Add ``shingles``, joining texts to their groups first so sets are shuffled only once."""
        doc_groups = candidates.groupBy("doc_id", "label").agg(
            F.collect_list("group").alias("groups")
        )
        if is_broadcastable(candidates):
            texts = self._texts.join(F.broadcast(doc_groups), "doc_id")
        else:
            texts = build_key_filter(doc_groups.select("doc_id"))(self._texts).join(
                doc_groups, "doc_id"
            )
        schema = StructType([*texts.drop("text").schema]).add("shingles", "binary")
        shingle_sets = texts.mapInArrow(
            partial(_compute_shingle_sets, similarity=self._similarity), schema
        )
        return shingle_sets.select(
            "doc_id", "label", "shingles", F.explode("groups").alias("group")
        )

    def _link(self, tiles: DataFrame) -> None:
        """Compare the sets within each tile, add matches as edges, and recompute the labels."""
        similarity = self._similarity
        tiles = broadcast_if_small(self._save(self._labelled(tiles)))
        sketches = self._summaries.join(tiles, "doc_id")
        tile_members = _collect_members(
            sketches, "tile", "n_shingles", "doc_id", "label", "sketch", "parity"
        )
        schema = "members array<struct<doc_id: long, label: long, n_shingles: long>>"
        candidates = tile_members.mapInArrow(
            partial(_find_candidates, similarity=similarity), schema
        )
        members = self._with_full_sets(self._save(self._pooled(candidates.distinct())))
        groups = _collect_members(members, "group", "doc_id", "label", "shingles")
        edges = groups.mapInArrow(
            partial(_verify_candidates, similarity=similarity), "src long, dst long"
        )
        self._links.append(self._save(edges))
        components = connected_components(
            reduce(DataFrame.union, self._links), self._save
        )
        self._labels = components.toDF("doc_id", "label")


def _assign_tiles(members: DataFrame, *slice_ids: Column) -> DataFrame:
    return members.select(F.xxhash64("node", *slice_ids).alias("tile"), "doc_id")


def _collect_members(rows: DataFrame, key: str, *columns: str) -> DataFrame:
    """Collect a sorted ``members`` array per tile or group, each of which has bounded weight."""
    members = F.sort_array(F.collect_list(F.struct(*columns))).alias("members")
    return rows.groupBy(key).agg(members).select("members")


def _flatten_members(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, list[slice]]:
    """Flatten ``members`` into one batch and return it with the slice for each input row."""
    members = batch["members"]
    offsets = lengths_to_offsets(members.value_lengths()).tolist()
    flattened = pa.RecordBatch.from_struct_array(members.flatten())
    return flattened, [slice(*bounds) for bounds in pairwise(offsets)]


def _token_matrix(sketches: pa.Array) -> np.ndarray:
    return get_text_buffers(sketches)[0].view(TOKEN_DTYPE).reshape(-1, SKETCH_SIZE)


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], similarity: JaccardSimilarity
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        shingle_sets = similarity.shingle_sets(batch["text"])
        token_bytes = similarity.sketches(shingle_sets).view(np.uint8)
        sketches = to_binary_array(
            token_bytes.ravel(), np.arange(len(shingle_sets) + 1) * token_bytes.shape[1]
        )
        yield (
            batch.drop_columns("text")
            .append_column("n_shingles", pa.array(map(len, shingle_sets), pa.int64()))
            .append_column(
                "set_digest",
                pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
            )
            .append_column("sketch", sketches)
            .append_column(
                "parity", pa.array(map(parity_map, shingle_sets), pa.binary())
            )
        )


def _descend(
    batches: Iterator[pa.RecordBatch], similarity: JaccardSimilarity
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_indices = np.repeat(np.arange(len(batch)), batch["nodes"].value_lengths())
        nodes = batch["nodes"].flatten().to_numpy()
        nodes, row_indices = similarity.descend(
            nodes, row_indices, _token_matrix(batch["sketch"])
        )
        members = {name: batch[name].take(row_indices) for name in ("doc_id", "label")}
        weights = np.maximum(batch["n_shingles"], MIN_WEIGHT)[row_indices]
        yield pa.record_batch({"node": nodes, **members, "weight": weights})


def _find_candidates(
    batches: Iterator[pa.RecordBatch], similarity: JaccardSimilarity
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members, tiles = _flatten_members(batch)
        labels = members["label"].to_numpy()
        sizes = members["n_shingles"].to_numpy()
        doc_ids = members["doc_id"].to_numpy()
        tokens = _token_matrix(members["sketch"])
        groups = []
        for tile_index in similarity.open_tiles(
            batch["members"].value_lengths().to_numpy(), tokens
        ):
            tile = tiles[tile_index]
            summaries = sizes[tile], tokens[tile], members["parity"][tile].to_pylist()
            for row_indices in similarity.suspect_groups(labels[tile], *summaries):
                groups.append(
                    tile.start
                    + row_indices[np.argsort(doc_ids[tile][row_indices], kind="stable")]
                )
        if groups:
            candidates = members.select(["doc_id", "label", "n_shingles"]).take(
                np.concatenate(groups)
            )
            member_lists = to_list_array(
                candidates.to_struct_array(), lengths_to_offsets(list(map(len, groups)))
            )
            yield pa.record_batch({"members": member_lists})


def _compute_shingle_sets(
    batches: Iterator[pa.RecordBatch], similarity: JaccardSimilarity
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        serialized_sets = [
            shingles.tobytes() for shingles in similarity.shingle_sets(batch["text"])
        ]
        yield batch.drop_columns("text").append_column(
            "shingles", pa.array(serialized_sets, pa.binary())
        )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], similarity: JaccardSimilarity
) -> Iterator[pa.RecordBatch]:
    for members, groups in map(_flatten_members, batches):
        doc_ids, labels = members["doc_id"].to_numpy(), members["label"].to_numpy()
        data, offsets = get_text_buffers(members["shingles"])
        shingle_sets = np.split(data.view(np.uint64), offsets[1:-1] // 8)
        pairs = [
            (group.start + src_index, group.start + dst_index)
            for group in groups
            for src_index, dst_index in similarity.spanning_links(
                labels[group], shingle_sets[group]
            )
        ]
        src, dst = np.array(pairs, np.int64).reshape(-1, 2).T
        yield pa.record_batch({"src": doc_ids[src], "dst": doc_ids[dst]})
