"""Connected components by randomised contraction.

Each pass assigns every vertex a leader, the vertex with the lowest hash among itself and its
neighbours, and rewrites the edges to connect leaders. The graph shrinks by a constant factor in
expectation, even for a single long path, and never grows. See Bögeholz, Brand and Todor,
"In-database connected component analysis" (ICDE 2020).
"""

from pyspark.sql import DataFrame

from veilspan.operators.frames import aggregate, with_columns_evaluated_once
from veilspan.operators.skew import KeySkew, Lookup
from veilspan.sources import scratch

# At or below this size, the overhead of further distributed passes outweighs their benefit.
MAX_REMAINDER_BYTES = 64 * 2**10


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``vertex`` with its ``component`` (lowest vertex id) and component ``size``.

    ``edges`` holds undirected edges in columns ``a`` and ``b`` and may contain duplicates. Pass
    isolated vertices as self-loops.
    """
    leaders_by_pass: list[Lookup] = []
    remaining = Lookup.save(_normalize_edges(edges))
    while not leaders_by_pass or remaining.n_bytes > MAX_REMAINDER_BYTES:
        leaders = Lookup.save(
            _choose_leaders(remaining.table, seed=len(leaders_by_pass))
        )
        leaders_by_pass.append(leaders)
        remaining = Lookup.save(_contract_edges(remaining.table, leaders))
    if not remaining.is_empty:
        leaders_by_pass.append(
            Lookup(
                _resolve_remaining_components(remaining.table), 2 * remaining.n_bytes
            )
        )

    roots = leaders_by_pass.pop()
    for leaders in reversed(leaders_by_pass):
        leader_to_root = roots.view("vertex AS leader", "leader AS root")
        with_root = leader_to_root.join(leaders.table, ["leader"], "left")
        roots = Lookup(
            with_root.selectExpr("vertex", "coalesce(root, leader) AS leader"),
            leaders.n_bytes,
        )
    members = scratch.save(roots.table) if leaders_by_pass else roots.table
    components = aggregate(
        members, ["leader"], component="min(vertex)", size="count(*)"
    )
    return (
        Lookup(components, 2 * roots.n_bytes).join(members, ["leader"]).drop("leader")
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    a, b = (
        f"struct(xxhash64({seed}, {endpoint}) AS draw, {endpoint} AS leader)"
        for endpoint in "ab"
    )
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS vertex", f"least({a}, {b}) AS offer"
    )
    return aggregate(candidates, ["vertex"], leader="min(offer).leader")


def _contract_edges(edges: DataFrame, leaders: Lookup) -> DataFrame:
    joined = edges
    for endpoint in "ab":
        endpoint_leaders = leaders.view(
            f"vertex AS {endpoint}", f"leader AS leader_{endpoint}"
        )
        joined = endpoint_leaders.join(
            joined, [endpoint], crowding=KeySkew(edges, [endpoint])
        )
    crossing_edges = joined.filter("leader_a != leader_b")
    return _normalize_edges(crossing_edges.selectExpr("leader_a AS a", "leader_b AS b"))


def _resolve_remaining_components(edges: DataFrame) -> DataFrame:
    """Return the final ``leader`` of each ``vertex`` in a graph of at most about 1,000 edges.

    Uses union-find (quick-find): for each edge, all vertices that share one endpoint's leader are
    reassigned to the other endpoint's leader.
    """
    graph = edges.selectExpr("sort_array(collect_list(struct(a, b))) AS edges")
    with_vertices = with_columns_evaluated_once(
        graph, vertex="array_union(edges.a, edges.b)"
    )
    a, b = (f"int(array_position(vertex, edge.{endpoint})) - 1" for endpoint in "ab")
    leader_expr = f"""
        aggregate(
            transform(edges, edge -> named_struct('a', {a}, 'b', {b})),
            vertex,
            (led, edge) -> transform(led, each -> IF(each = led[edge.b], led[edge.a], each)))"""
    with_leaders = with_columns_evaluated_once(with_vertices, leader=leader_expr)
    return with_leaders.selectExpr("inline(arrays_zip(vertex, leader))")
