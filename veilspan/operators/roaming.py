"""Graph analysis of device moves between access points."""

from fractions import Fraction

from pyspark.sql import DataFrame

from veilspan.operators.components import connected_components
from veilspan.operators.frames import aggregate
from veilspan.operators.movement import find_moves
from veilspan.operators.pagerank import pagerank
from veilspan.operators.skew import KeySkew, Lookup


def roaming_flows(sessions: DataFrame) -> DataFrame:
    """Count moves and devices per origin and destination, with the share of the origin's moves."""
    flows = Lookup.save(
        aggregate(
            find_moves(sessions),
            ["from_ap", "to_ap"],
            n_moves="count(*)",
            n_devices="count(DISTINCT mac_address)",
        )
    )
    outgoing_totals = Lookup(
        aggregate(flows.table, ["from_ap"], n_leaving="sum(n_moves)"), flows.n_bytes
    )
    return outgoing_totals.join(flows.table, ["from_ap"]).selectExpr(
        *flows.table.columns, "n_moves / n_leaving AS share"
    )


def roaming_zones(
    sessions: DataFrame, min_share: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Group access points connected by edges with at least ``min_share`` of each endpoint's moves.

    Applying the threshold to both endpoints stops a busy hub from merging the site into one zone.
    """
    pairs = Lookup.save(
        aggregate(
            find_moves(sessions),
            ["least(from_ap, to_ap) AS a", "greatest(from_ap, to_ap) AS b"],
            n_moves="count(*)",
        )
    )
    endpoints = pairs.table.selectExpr("explode(array(a, b)) AS place", "n_moves")
    traffic = Lookup(
        aggregate(endpoints, ["place"], total="sum(n_moves)"), 2 * pairs.n_bytes
    )
    meets_min_share = (
        f"n_moves * {min_share.denominator} >= total * {min_share.numerator}"
    )
    edges = pairs.table
    for endpoint in "ab":
        totals = traffic.view(f"place AS {endpoint}", "total")
        edges = totals.join(
            edges, [endpoint], crowding=KeySkew(pairs.table, [endpoint])
        )
        edges = edges.filter(meets_min_share).drop("total")
    self_loops = sessions.selectExpr("access_point AS a", "access_point AS b")
    zones = connected_components(edges.selectExpr("a", "b").unionByName(self_loops))
    return zones.selectExpr(
        "vertex AS access_point", "component AS zone", "size AS zone_size"
    )


def rank_access_points(sessions: DataFrame, damping: float = 0.85) -> DataFrame:
    """Return the PageRank ``score`` of every access point, weighting edges by move count."""
    edges = aggregate(
        find_moves(sessions),
        ["from_ap AS source", "to_ap AS target"],
        weight="count(*)",
    )
    scores = pagerank(
        sessions.selectExpr("access_point AS vertex").distinct(), edges, damping
    )
    return scores.selectExpr("vertex AS access_point", "score")
