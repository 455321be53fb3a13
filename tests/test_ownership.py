"""Test task-local and distributed graph jobs against a brute-force transitive closure."""

from itertools import pairwise, product
from random import Random
from time import process_time

import pytest

from siteroll.graph import paths
from siteroll.graph.components import connected_components
from siteroll.graph.cycles import strongly_connected_components
from siteroll.graph.paths import distances_from_sources
from siteroll.graph.totals import downstream_totals
from siteroll.ownership.families import OwnershipComponent
from siteroll.ownership.holdings import (
    _find_cycle_members,
    _totals,
    consolidate_workforce,
    find_ownership_cycles,
    top_owners,
)
from siteroll.storage.scratch import scratch_tables
from tests.builders import collect_sorted, table


def name(company: int) -> str:
    return f"{company:08d}"


def make_random_edges() -> list[tuple[int, int]]:
    rng = Random(3)
    return [(rng.randrange(100, 130), rng.randrange(100, 130)) for _ in range(42)]


EDGES = [
    *pairwise(range(1, 12)),
    (2, 7),
    (50, 7),
    *((20, 21), (21, 22), (22, 20), (22, 23), (23, 24), (24, 23), (24, 25), (25, 25)),
    *((30, 31), (30, 32), (31, 33), (32, 33), (30, 31)),
    *((40, 41), (41, 42), (42, 43), (43, 44), (44, 40), (44, 45)),
    *make_random_edges(),
]


def compute_shortest_paths() -> dict[tuple[str, str], int]:
    """Compute shortest path lengths over ``EDGES`` with Floyd-Warshall, excluding self-paths."""
    distances = {
        (name(owner), name(owned)): 1 for owner, owned in EDGES if owner != owned
    }
    companies = {company for pair in distances for company in pair}
    for via, src, dst in product(companies, repeat=3):
        if src != dst and (src, via) in distances and (via, dst) in distances:
            length = distances[src, via] + distances[via, dst]
            distances[src, dst] = min(length, distances.get((src, dst), length))
    return distances


PATH_LENGTHS = compute_shortest_paths()
DESCENDANTS = {
    owner: {b for a, b in PATH_LENGTHS if a == owner} for owner, _ in PATH_LENGTHS
}

# With a threshold of 4 edges, all but one component use the distributed algorithm.
parametrize_component_threshold = pytest.mark.parametrize("small_links", [4, 1000])


@pytest.fixture
def partners(spark):
    rows = [
        {
            "tipo_socio": "PESSOA JURIDICA",
            "cnpj_cpf_socio": f"{name(a)}000100",
            "cnpj_basico": name(b),
        }
        for a, b in EDGES
    ]
    return table(spark, "socios", rows)


@parametrize_component_threshold
def test_top_owners(partners, small_links):
    subsidiaries = {company for _, company in PATH_LENGTHS}
    expected = [
        (b, a, depth) for (a, b), depth in PATH_LENGTHS.items() if a not in subsidiaries
    ]
    assert collect_sorted(top_owners(partners, small_links)) == sorted(expected)


@parametrize_component_threshold
def test_find_ownership_cycles(partners, small_links):
    sccs = {
        a: {a} | {b for b in descendants if (b, a) in PATH_LENGTHS}
        for a, descendants in DESCENDANTS.items()
    }
    expected = [
        (company, min(scc), len(scc)) for company, scc in sccs.items() if len(scc) > 1
    ]
    assert collect_sorted(find_ownership_cycles(partners, small_links)) == sorted(
        expected
    )


@parametrize_component_threshold
def test_consolidate_workforce(spark, partners, small_links):
    headcounts = {
        name(company): company**2 - 50 for company in range(130) if company % 4
    }
    workforce_df = spark.createDataFrame(
        [(company, 2, count) for company, count in headcounts.items()],
        "cnpj_basico string, active_sites bigint, employees bigint",
    )
    expected = []
    for owner, descendants in sorted(DESCENDANTS.items()):
        counts = [
            headcounts[company]
            for company in descendants | {owner}
            if company in headcounts
        ]
        expected.append(
            (
                owner,
                len(descendants),
                2 * len(counts),
                headcounts.get(owner, 0),
                sum(counts),
            )
        )
    assert (
        collect_sorted(consolidate_workforce(partners, workforce_df, small_links))
        == expected
    )


@pytest.fixture
def save(spark):
    """Yield a function that saves scratch tables and tracks its call count in ``calls``."""
    with scratch_tables(spark, "test") as save_table:

        def save_spy(df):
            save_spy.calls += 1
            return save_table(df)

        save_spy.calls = 0
        yield save_spy


def make_edges_df(spark, edges):
    return spark.createDataFrame(
        [(name(a), name(b)) for a, b in edges], "src string, dst string"
    )


def test_connected_components_converge_across_batches_in_few_passes(
    spark, save, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    star_edges = [(5000, leaf) for leaf in range(5001, 5400)]
    edges_df = make_edges_df(spark, [*pairwise(range(1000)), *star_edges, (9000, 9000)])
    nodes_by_component = {}
    for node, component in collect_sorted(
        connected_components(edges_df, save, batch_edges=50)
    ):
        nodes_by_component.setdefault(component, []).append(int(node))
    assert sorted(nodes_by_component.values()) == [
        list(range(1000)),
        list(range(5000, 5400)),
        [9000],
    ]
    assert save.calls < 25


def test_long_chain_is_traversed_in_few_passes(spark, save):
    distances_df = distances_from_sources(
        make_edges_df(spark, pairwise(range(500))), save
    )
    assert collect_sorted(distances_df) == [
        (name(0), name(node), node) for node in range(1, 500)
    ]
    assert save.calls < 30


@pytest.mark.parametrize(
    "way_back", [[0], range(498, -1, -1)], ids=["one link", "link by link"]
)
def test_long_cycle_is_detected_in_few_passes(spark, save, way_back):
    edges_df = make_edges_df(spark, pairwise([*range(500), *way_back]))
    components = collect_sorted(strongly_connected_components(edges_df, save))
    assert (
        len(components) == 500 and len({component for _, component in components}) == 1
    )
    assert save.calls < 40


def make_component(edges) -> OwnershipComponent:
    workforce = {
        "src_sites": 1,
        "dst_sites": 1,
        "src_employees": -2,
        "dst_employees": -2,
    }
    return OwnershipComponent(
        [{"src": name(a), "dst": name(b), **workforce} for a, b in edges]
    )


def test_ten_thousand_edge_chain_is_traversed_in_linear_time():
    component = make_component(pairwise(range(10_001)))
    start_time = process_time()
    cycle_members = list(_find_cycle_members(component))
    totals = sorted(_totals(component))
    assert process_time() - start_time < 1
    sizes = {name(company): 10_001 - company for company in range(10_000)}
    assert not cycle_members and totals == [
        (c, size - 1, size, -2, -2 * size) for c, size in sizes.items()
    ]


# Chains with 200 nodes of in-degree 2. Each node's second owner is either a separate root
# or the node two hops upstream.
CO_OWNED_EDGES = [
    *pairwise(range(201)),
    *((1000 + company, company) for company in range(1, 201)),
]
MULTI_PATH_EDGES = [
    *pairwise(range(202)),
    *((company, company + 2) for company in range(200)),
]


def assert_consolidated_totals(spark, edges, save, **options):
    component = make_component(edges)
    nodes = {node for edge in edges for node in edge}
    weights_df = spark.createDataFrame(
        [(name(n), n) for n in nodes], "node string, weight bigint"
    )
    totals_df = downstream_totals(
        save(make_edges_df(spark, edges)), weights_df, save, **options
    )
    expected = [
        (name(n), n + sum(map(int, component.below(name(n))))) for n in sorted(nodes)
    ]
    assert collect_sorted(totals_df) == expected


def test_multi_parent_chains_are_traversed_in_few_passes(spark, save):
    edges = [*CO_OWNED_EDGES, *((2000 + a, 2000 + b) for a, b in MULTI_PATH_EDGES)]
    component = make_component(edges)
    roots = component.owns.keys() - component.owned_by.keys()
    expected = [
        (root, *node_distance)
        for root in roots
        for node_distance in component.below(root).items()
    ]
    assert collect_sorted(
        distances_from_sources(save(make_edges_df(spark, edges)), save)
    ) == sorted(expected)
    assert save.calls < 25
    save.calls = 0
    assert_consolidated_totals(spark, edges, save)
    assert save.calls < 30


def test_chains_and_diamonds_are_aggregated_without_transitive_closure(spark, save):
    diamond = [(0, 1), (0, 2), (1, 3), (2, 3)]
    diamonds = [(n + a, n + b) for n in range(500, 530, 3) for a, b in diamond]
    edges = [*CO_OWNED_EDGES[:30], *CO_OWNED_EDGES[200:230], (30, 500), *diamonds]
    row_counts = []

    def save_and_count_rows(df):
        df = save(df)
        row_counts.append(df.count())
        return df

    assert_consolidated_totals(spark, edges, save_and_count_rows, core_nodes=12)
    assert max(row_counts) <= len(edges)


def test_shortest_paths_are_complete_with_stride_growth_disabled(
    spark, save, monkeypatch
):
    monkeypatch.setattr(paths, "STRIDE_ROWS", 0)
    edges = [(a, b) for a, b in MULTI_PATH_EDGES if b < 40]
    sources_df = spark.createDataFrame([(name(0),)], "node string")
    distances_df = paths.shortest_paths(
        save(make_edges_df(spark, edges)), sources_df, save
    )
    assert collect_sorted(distances_df) == [
        (name(0), name(n), (n + 1) // 2) for n in range(40)
    ]
