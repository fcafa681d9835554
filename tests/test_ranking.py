"""The rank rule on exact small graphs, its invariants, the split-hub layout and the plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from iterlytics.operators import ranking as pr
from iterlytics.plans import link_rank

CLOSED = [(1, 2), (1, 3), (2, 3), (3, 1)]
QUIRKS = [(1, 2), (1, 2), (1, 3), (2, 2), (2, 4), (3, 1), (5, 1), (5, 6)]
CHAIN = [(1, 2), (2, 3)]

# Ranks worked out with exact fractions for the graphs above.
EXPECTED = {
    ("closed", 1): {1: 1.0, 2: 0.575, 3: 1.425},
    ("closed", 2): {1: 1.36125, 2: 0.575, 3: 1.06375},
    ("closed", 3): {1: 1.0541875, 2: 0.72853125, 3: 1.21728125},
    ("quirks", 1): {1: 1.425, 2: 1.141666666667, 3: 0.433333333333, 4: 0.575, 6: 0.575},
    ("quirks", 2): {1: 0.518333333333, 2: 1.442708333333, 3: 0.55375, 4: 0.635208333333},
    ("quirks", 3): {1: 0.6206875, 2: 1.056873263889, 3: 0.296861111111, 4: 0.763151041667},
    ("chain", 1): {2: 1.0, 3: 1.0},
    ("chain", 2): {3: 1.0},
    ("chain", 3): {},
}
GRAPHS = {"closed": CLOSED, "quirks": QUIRKS, "chain": CHAIN}


def edges(spark, pairs, key="bigint"):
    return spark.createDataFrame(pairs, f"src {key}, dst {key}")


def as_dict(df):
    return {r["id"]: r["rank"] for r in df.collect()}


def assert_ranks(got, expected, tol=1e-11):
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, abs=tol), k


@pytest.mark.parametrize("name,iterations", sorted(EXPECTED))
def test_exact_ranks(spark, name, iterations):
    got = as_dict(pr.link_rank(edges(spark, GRAPHS[name]), iterations))
    assert_ranks(got, EXPECTED[(name, iterations)], tol=1e-11 if name != "quirks" else 1e-11)


@pytest.mark.parametrize("iterations", [1, 2, 3])
def test_string_ids_match_long_ids(spark, iterations):
    pairs = [(f"v{a}", f"v{b}") for a, b in QUIRKS]
    got = as_dict(pr.link_rank(edges(spark, pairs, "string"), iterations))
    assert_ranks({int(k[1:]): v for k, v in got.items()}, EXPECTED[("quirks", iterations)])


def test_split_hubs_give_the_same_ranks(spark):
    hub = [(0, d) for d in range(1, 40)] + [(d, 0) for d in range(1, 40)] + QUIRKS
    plain = as_dict(pr.link_rank(edges(spark, hub), 3))
    graph = pr.prepare_graph(edges(spark, hub), max_bucket_edges=4)
    try:
        assert "bucket" in graph.keys
        split = as_dict(pr.rank_vertices(graph, 3))
    finally:
        graph.unpersist()
    assert_ranks(split, plain, tol=1e-12)


def test_hot_copies_without_line_ids_are_spread(spark):
    # One source holds most edges, nearly all of them copies of a single link.
    hub = [(0, 1)] * 300 + [(0, d) for d in range(2, 30)] + [(d, 0) for d in range(1, 30)] + QUIRKS
    plain = as_dict(pr.link_rank(edges(spark, hub), 3))
    graph = pr.prepare_graph(edges(spark, hub), max_bucket_edges=16)
    try:
        rows = graph.edges.where("src = 0").collect()
        assert len(rows) == 328 and {r.out_degree for r in rows} == {328}
        assert len({r.bucket for r in rows if r.dst == 1}) == 19
        split = as_dict(pr.rank_vertices(graph, 3))
    finally:
        graph.unpersist()
    assert_ranks(split, plain, tol=1e-12)


def test_hot_sources_with_line_ids_are_spread_by_line(spark):
    hub = [(0, 1)] * 300 + [(d, 0) for d in range(1, 30)] + QUIRKS
    rows = [(i, a, b) for i, (a, b) in enumerate(hub)]
    e = spark.createDataFrame(rows, "line_id bigint, src bigint, dst bigint")
    plain = as_dict(pr.link_rank(e, 3))
    graph = pr.prepare_graph(e, max_bucket_edges=16)
    try:
        buckets = [r.bucket for r in graph.edges.where("src = 0").collect()]
        assert len(buckets) == 300 and len(set(buckets)) > 10
        split = as_dict(pr.rank_vertices(graph, 3))
    finally:
        graph.unpersist()
    assert_ranks(split, plain, tol=1e-12)


def test_partition_count_does_not_matter(spark):
    e = edges(spark, QUIRKS * 3 + CLOSED)
    base = as_dict(pr.link_rank(e, 3))
    for n in (1, 3, 13):
        assert_ranks(as_dict(pr.link_rank(e.repartition(n), 3, partitions=n)), base, tol=1e-12)


def test_doubling_every_edge_changes_nothing(spark):
    base = as_dict(pr.link_rank(edges(spark, QUIRKS), 3))
    assert_ranks(as_dict(pr.link_rank(edges(spark, QUIRKS * 2), 3)), base, tol=1e-12)


def test_relabelling_permutes_ranks(spark):
    relabel = {1: 50, 2: 40, 3: 30, 4: 20, 5: 10, 6: 60}
    base = as_dict(pr.link_rank(edges(spark, QUIRKS), 2))
    moved = as_dict(pr.link_rank(edges(spark, [(relabel[a], relabel[b]) for a, b in QUIRKS]), 2))
    assert_ranks(moved, {relabel[k]: v for k, v in base.items()}, tol=1e-12)


def test_steps_compose(spark):
    e = edges(spark, QUIRKS)
    graph = pr.prepare_graph(e)
    try:
        contribs = pr.rank_contributions(graph, pr.init_ranks(e))
        assert_ranks(as_dict(pr.update_ranks(contribs)), EXPECTED[("quirks", 1)])
    finally:
        graph.unpersist()


def test_trace_and_mass(spark):
    trace = pr.link_rank_trace(edges(spark, QUIRKS), 3).collect()
    for k in (1, 2, 3):
        assert_ranks({r.id: r.rank for r in trace if r.iteration == k}, EXPECTED[("quirks", k)])
    mass = {r.iteration: r for r in pr.rank_mass(edges(spark, QUIRKS), 3).collect()}
    assert mass[0].vertices == 4 and mass[0].total_rank == 4.0 and mass[0].lost_rank == 0.0
    assert mass[1].vertices == 5
    assert mass[1].lost_rank == pytest.approx(0.575 + 0.575)


def test_many_iterations_cut_lineage(spark):
    ring = [(i, (i + 1) % 7) for i in range(7)]
    graph = pr.prepare_graph(edges(spark, ring))
    try:
        ranks = as_dict(pr.rank_vertices(graph, 30, checkpoint_interval=5))
    finally:
        graph.unpersist()
    assert_ranks(ranks, {i: 1.0 for i in range(7)}, tol=1e-12)


def test_top_ranked_breaks_ties_by_id(spark):
    ranks = spark.createDataFrame([(3, 1.0), (1, 1.0), (2, 2.0), (4, 0.5)], "id bigint, rank double")
    rows = [tuple(r) for r in pr.top_ranked(ranks, 3).collect()]
    assert rows == [(1, 2, 2.0), (2, 1, 1.0), (3, 3, 1.0)]


def _exchanges(node) -> list[str]:
    """Shuffle exchanges of a physical plan, not descending into cached relations."""
    name = node.nodeName()
    if name.startswith("InMemoryTableScan") or name.startswith("TableCacheQueryStage"):
        return []
    if name == "AdaptiveSparkPlan":
        return _exchanges(node.executedPlan())
    found = [node.toString()] if name == "Exchange" else []
    if "QueryStage" in name:
        found += _exchanges(node.plan())
    children = node.children()
    for i in range(children.size()):
        found += _exchanges(children.apply(i))
    return found


def test_iterations_do_not_move_the_graph(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        e = edges(spark, [(i % 50, (i * 7) % 50) for i in range(500)])
        graph = pr.prepare_graph(e)
        try:
            ranks = pr.rank_vertices(graph, 3)
            ranks.collect()
            plan = ranks._jdf.queryExecution().executedPlan()
            shuffles = _exchanges(plan)
            text = plan.toString()
        finally:
            graph.unpersist()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # One exchange per iteration, for the contribution sums by destination; the cached graph,
    # the sources table and the ranks they join are never re-partitioned.
    assert len(shuffles) == 3, shuffles
    assert all("hashpartitioning(id" in s for s in shuffles), shuffles
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_prepared_graph_columns(spark):
    graph = pr.prepare_graph(edges(spark, QUIRKS), partitions=3)
    try:
        rows = sorted(tuple(r) for r in graph.edges.select("src", "dst", "out_degree").collect())
        assert graph.edges.rdd.getNumPartitions() == 3
        assert graph.edges.is_cached
    finally:
        graph.unpersist()
    assert rows == sorted((a, b, dict([(1, 3), (2, 2), (3, 1), (5, 2)])[a]) for a, b in QUIRKS)


def test_ranking_takes_plain_edges(spark):
    e = edges(spark, [(1, 2), (2, 3), (3, 1), (1, 3)])
    got = {r.id: r.rank for r in pr.rank_vertices(e, 3).collect()}
    assert got == pytest.approx({1: 1.0541875, 2: 0.72853125, 3: 1.21728125}, abs=1e-12)


def test_no_edges_give_no_ranks(spark):
    e = edges(spark, [])
    ranks = pr.link_rank(e, 3)
    assert ranks.columns == ["id", "rank"] and ranks.count() == 0
    assert pr.link_rank_trace(e, 2).count() == 0
    mass = [tuple(r) for r in pr.rank_mass(e, 2).orderBy("iteration").collect()]
    assert mass == [(0, 0, 0.0, 0.0), (1, 0, 0.0, 0.0), (2, 0, 0.0, 0.0)]


@pytest.mark.parametrize("line_ids", [True, False])
def test_prepared_rows_do_not_depend_on_the_bucket_size(spark, line_ids):
    hub = [(0, 1)] * 300 + [(0, d) for d in range(2, 30)] + [(d, 0) for d in range(1, 30)] + QUIRKS
    e = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(hub)], "line_id bigint, src bigint, dst bigint")
    found = []
    for most in (16, 1_000_000):
        graph = pr.prepare_graph(e if line_ids else e.drop("line_id"), max_bucket_edges=most)
        found.append((graph.edges.columns, sorted(graph.edges.select("src", "dst", "out_degree").collect())))
        tasks = graph.edges.where("src = 0").select(F.spark_partition_id()).distinct().count()
        assert tasks > 3 if most == 16 else tasks == 1
        graph.unpersist()
    assert found[0] == found[1] and len(found[0][1]) == len(hub)


def _write_hub_lines(spark, folder):
    lines = [(i, f"7 {i % 50}") for i in range(900)] + [(900 + i, f"{i} 7") for i in range(50)]
    table = spark.createDataFrame(lines, "line_id bigint, value string").withColumn("source_file", F.lit("a"))
    table.withColumn("ingest_ts", F.lit("2026-01-01").cast("timestamp")).write.parquet(f"{folder}/edge_lines.parquet")


def test_released_graph_leaves_nothing_cached(spark, workdir):
    _write_hub_lines(spark, workdir)
    stored = spark.sparkContext._jsc.getPersistentRDDs
    before = set(stored())
    table = link_rank.prepared_graph(spark, workdir, max_bucket_edges=100)
    assert table.is_cached and table.count() == 950
    assert table.where("src = 7").select(F.spark_partition_id()).distinct().count() > 3
    assert len(set(stored()) - before) == 1
    table.unpersist(blocking=True)
    assert set(stored()) <= before


def test_contributions_of_a_hot_source_are_spread(spark, workdir):
    _write_hub_lines(spark, workdir)
    found = link_rank.rank_contributions(spark, workdir, max_bucket_edges=100)
    hot = found.where("line_id < 900").select("contrib", F.spark_partition_id().alias("task")).collect()
    assert len(hot) == 900 and len({r.task for r in hot}) > 3
    assert {r.contrib for r in hot} == {1 / 901}
    assert found.count() == 950
