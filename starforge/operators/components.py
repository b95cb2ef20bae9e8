"""Connected components of members linked directly or transitively by shared keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.lookups import balanced_join, lookup_join
from starforge.sources.scratch import materialize


def connected_groups(
    links_df: DataFrame, member_col: str, key_cols: Sequence[str]
) -> DataFrame:
    """Return `group_id` (the lowest member) and `group_size` for each bigint member that shares a key with another.

    Members of a key are linked only to its lowest member rather than pairwise, so the edge count never
    exceeds the link count, however many members a key has.
    """
    links_df = materialize(links_df.select(member_col, *key_cols), "links")
    hubs_df = links_df.groupBy(*key_cols).agg(
        F.min(member_col).alias("hub"), F.max(member_col).alias("highest")
    )
    edges_df = balanced_join(
        links_df, hubs_df.filter(F.col("hub") < F.col("highest")), key_cols
    )
    edges_df = (
        edges_df.filter(F.col(member_col) != F.col("hub"))
        .select(member_col, "hub")
        .distinct()
    )
    return connected_components(edges_df).toDF(member_col, "group_id", "group_size")


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return the `component` and component `size` of each `node` in an edge list of two bigint columns.

    A component's ID is its lowest node. Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration
    merges every node into its minimum neighbour under a new ordering, until no edges remain. This shrinks even a path
    graph by a constant factor, so the number of iterations is logarithmic in the size of the largest component.
    """
    edges_df = materialize(edges_df.toDF("left", "right"), "edges")
    mappings = []
    while not mappings or not edges_df.isEmpty():
        mappings.append(
            _materialize_sized_like(
                edges_df,
                _select_representatives(edges_df, seed=len(mappings)),
                "merges",
            )
        )
        edges_df = _materialize_sized_like(
            edges_df, _contract_edges(edges_df, mappings[-1]), "edges"
        )
    labels_df = mappings.pop()
    for mapping_df in reversed(mappings):
        joined_df = lookup_join(
            mapping_df, labels_df.toDF("label", "later_label"), "label", "left"
        )
        labels_df = joined_df.select(
            "node", F.coalesce("later_label", "label").alias("label")
        )
    labels_df = (
        _materialize_sized_like(mappings[0], labels_df, "labels")
        if mappings
        else labels_df
    )
    components_df = labels_df.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(labels_df, components_df, "label").select(
        "node", "component", "size"
    )


def _materialize_sized_like(
    reference_df: DataFrame, df: DataFrame, label: str
) -> DataFrame:
    """Materialise `df` coalesced to a similarly sized stored table's partition count, so it shrinks with the graph."""
    return materialize(df.coalesce(max(1, reference_df.rdd.getNumPartitions())), label)


def _select_representatives(edges_df: DataFrame, seed: int) -> DataFrame:
    """Map each node to the minimum of itself and its neighbours.

    The first iteration orders by ID, which contracts a star centred on its lowest node in one step; later ones by hash.
    """

    def sort_key(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col) if seed else F.col(node_col)

    min_endpoint = F.when(
        sort_key("left") <= sort_key("right"), F.col("left")
    ).otherwise(F.col("right"))
    candidates_df = edges_df.select(
        F.explode(F.array("left", "right")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates_df.groupBy("node").agg(
        F.min_by("offer", sort_key("offer")).alias("label")
    )


def _contract_edges(edges_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Replace endpoints with their representatives, dropping self-loops and duplicate edges."""
    relabelled_df = lookup_join(
        lookup_join(edges_df, mapping_df.toDF("left", "a"), "left"),
        mapping_df.toDF("right", "b"),
        "right",
    )
    remaining_df = relabelled_df.filter(F.col("a") != F.col("b"))
    return remaining_df.select(
        F.least("a", "b").alias("left"), F.greatest("a", "b").alias("right")
    ).distinct()
