"""Transitive corporate ownership, supporting arbitrary depth and cycles."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteroll.graph.cycles import strongly_connected_components
from siteroll.graph.paths import distances_from_sources
from siteroll.graph.totals import downstream_totals
from siteroll.operators.headcount import company_workforce
from siteroll.ownership.families import (
    MAX_SMALL_COMPONENT_EDGES,
    OwnershipComponents,
    OwnershipComponent,
    traverse_components,
)
from siteroll.ownership.groups import label_components
from siteroll.sources.registry import Registry
from siteroll.storage.scratch import CheckpointFn, materialize, scratch_tables


def top_owners(
    partners: DataFrame, max_small_edges: int = MAX_SMALL_COMPONENT_EDGES
) -> DataFrame:
    """Return one row per company and ``top_owner``, with the shortest path length as ``depth``.

    A top owner is a root of the ownership graph: a company that no other company owns.
    """
    with scratch_tables(partners.sparkSession, "top-owners") as checkpoint:
        components = OwnershipComponents.of(partners, checkpoint, max_small_edges)
        schema = "cnpj_basico string, top_owner string, depth int"
        owners = traverse_components(components.small, _find_root_owners, schema)
        if not components.large.isEmpty():
            distances = distances_from_sources(components.large, checkpoint)
            owners = owners.union(distances.select("node", "source", "distance"))
        return materialize(owners, "top-owners")


def find_ownership_cycles(
    partners: DataFrame, max_small_edges: int = MAX_SMALL_COMPONENT_EDGES
) -> DataFrame:
    """Return each company that is part of an ownership cycle.

    ``ring_id`` and ``ring_size`` are the minimum id and size of its strongly connected component.
    """
    with scratch_tables(partners.sparkSession, "rings") as checkpoint:
        components = OwnershipComponents.of(partners, checkpoint, max_small_edges)
        schema = "cnpj_basico string, ring_id string, ring_size bigint"
        cycle_members = traverse_components(
            components.small, _find_cycle_members, schema
        )
        if not components.large.isEmpty():
            scc_labels = label_components(
                strongly_connected_components(components.large, checkpoint), checkpoint
            )
            cycle_members = cycle_members.union(scc_labels.filter(F.col("size") > 1))
        return materialize(cycle_members, "rings")


def consolidate_workforce(
    partners: DataFrame,
    workforce: DataFrame,
    max_small_edges: int = MAX_SMALL_COMPONENT_EDGES,
) -> DataFrame:
    """Sum ``workforce`` over each owning company and all of its subsidiaries.

    Each subsidiary is counted once and in full, even if it is reachable by multiple paths.
    """
    with scratch_tables(partners.sparkSession, "consolidation") as checkpoint:
        components = OwnershipComponents.of(partners, checkpoint, max_small_edges)
        workforce = checkpoint(workforce)
        edges = components.small
        for side in ("src", "dst"):
            edges = edges.join(
                workforce.toDF(side, f"{side}_sites", f"{side}_employees"), side, "left"
            )
        schema = """
            cnpj_basico string, subsidiaries bigint, active_sites bigint, own_employees bigint,
            employees bigint
        """
        totals = traverse_components(edges.fillna(0), _totals, schema)
        if not components.large.isEmpty():
            totals = totals.unionByName(
                _aggregate_large_components(components.large, workforce, checkpoint)
            )
        return materialize(totals, "holdings")


def ultimate_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ultimate parent companies of each company."""
    return top_owners(Registry.from_parquet(spark, data_dir).partners)


def ownership_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rings of companies that own each other, directly or through others."""
    return find_ownership_cycles(Registry.from_parquet(spark, data_dir).partners)


def consolidated_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each holding's active sites and employees, including direct and indirect subsidiaries."""
    registry = Registry.from_parquet(spark, data_dir)
    return consolidate_workforce(registry.partners, company_workforce(registry))


def _find_root_owners(family: OwnershipComponent) -> Iterator[tuple[str, str, int]]:
    for root in family.owns.keys() - family.owned_by.keys():
        for company, depth in family.below(root).items():
            yield company, root, depth


def _find_cycle_members(family: OwnershipComponent) -> Iterator[tuple[str, str, int]]:
    for scc in family.rings():
        if len(scc) > 1:
            scc_id = min(scc)
            yield from ((member, scc_id, len(scc)) for member in scc)


def _totals(family: OwnershipComponent) -> Iterator[tuple[str, int, int, int, int]]:
    """Yield consolidated totals for each owner in a component.

    Strongly connected components (SCCs) are processed bottom-up, tracking reachability in bitsets.
    Each SCC reuses the total of the child that reaches the most SCCs, then adds its own weights and
    those of any reachable SCCs that this child does not cover.
    """
    endpoints = [(edge, side) for edge in family.links for side in ("src", "dst")]
    company_weights = {
        edge[side]: (1, edge[f"{side}_sites"], edge[f"{side}_employees"])
        for edge, side in endpoints
    }
    sccs = family.rings()
    scc_index = {company: index for index, scc in enumerate(sccs) for company in scc}
    scc_weights = np.zeros((len(sccs), 3), np.int64)
    np.add.at(
        scc_weights,
        [scc_index[company] for company in company_weights],
        list(company_weights.values()),
    )
    reachable_masks, totals = [], []
    for index, scc in enumerate(sccs):
        children = {
            scc_index[subsidiary]
            for member in scc
            for subsidiary in family.owns.get(member, ())
        }
        children.discard(index)
        reachable_mask, total = 0, scc_weights[index]
        if children:
            largest_child = max(
                children, key=lambda child: reachable_masks[child].bit_count()
            )
            for child in children:
                reachable_mask |= reachable_masks[child]
            total = total + totals[largest_child]
            if remaining_mask := reachable_mask ^ reachable_masks[largest_child]:
                packed_bits = np.frombuffer(
                    remaining_mask.to_bytes(index // 8 + 1, "little"), np.uint8
                )
                total += scc_weights[
                    np.flatnonzero(np.unpackbits(packed_bits, bitorder="little"))
                ].sum(axis=0)
        reachable_masks.append(reachable_mask | 1 << index)
        totals.append(total)
        company_count, site_count, employee_count = total.tolist()
        for owner in filter(family.owns.__contains__, scc):
            yield owner, company_count - 1, site_count, company_weights[owner][
                2
            ], employee_count


def _aggregate_large_components(
    edges: DataFrame, workforce: DataFrame, checkpoint: CheckpointFn
) -> DataFrame:
    """Compute consolidated totals for large components using the condensation graph.

    Each SCC is contracted to a single node, since all its members reach the same companies.
    """
    companies = checkpoint(
        edges.selectExpr("stack(2, src, true, dst, false) AS (cnpj_basico, is_owner)")
        .groupBy("cnpj_basico")
        .agg(F.max("is_owner").alias("is_owner"))
        .join(
            strongly_connected_components(edges, checkpoint).toDF(
                "cnpj_basico", "ring"
            ),
            "cnpj_basico",
            "left",
        )
        .join(workforce, "cnpj_basico", "left")
        .fillna(0)
        .withColumn("node", F.coalesce("ring", "cnpj_basico"))
    )
    nodes = companies.select("cnpj_basico", "node")
    condensed_edges = checkpoint(
        edges.join(nodes.toDF("src", "src_node"), "src")
        .join(nodes.toDF("dst", "dst_node"), "dst")
        .filter(F.col("src_node") != F.col("dst_node"))
        .selectExpr("src_node AS src", "dst_node AS dst")
        .distinct()
    )
    weights = companies.groupBy("node").agg(
        F.count("*").alias("companies"),
        F.sum("active_sites").alias("active_sites"),
        F.sum("employees").alias("employees"),
    )
    return (
        companies.filter("is_owner")
        .selectExpr("cnpj_basico", "node", "employees AS own_employees")
        .join(
            checkpoint(
                downstream_totals(condensed_edges, checkpoint(weights), checkpoint)
            ),
            "node",
        )
        .withColumn("subsidiaries", F.col("companies") - 1)
        .drop("node", "companies")
    )
