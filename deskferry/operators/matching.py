"""Maximum-weight bipartite matching using an ascending auction.

*Bidders* compete for *lots*. Candidate pairs are never enumerated, since one shared key can make their
number quadratic. Instead, both sides list the *hubs* they belong to, and any bidder in a hub can match
any of its lots at the hub's weight. Every step is a join or an aggregation over these memberships,
so a group of any size is distributed over as many tasks as it needs.

A lot's *value* to a bidder is its weight minus its price. A matching has maximum weight if each
matched bidder holds a lot of the highest value to it, no unmatched bidder has a positive value, and
unassigned lots have price 0 (Demange, Gale and Sotomayor, "Multi-item auctions", 1986). The first and
last conditions are invariants, and the auction runs until the second holds. In each round:

1. Each bidder selects its best hub. Among lots of equal value it prefers the lowest *level*: 0 for an
   unassigned lot, otherwise a lower bound on the number of reassignments needed to release the lot.
2. The n-th unassigned bidder of a hub bids for its n-th best lot, so equivalent bidders don't collide.
3. Each lot goes to the bidder whose alternatives have the highest level, and its own level increases.
4. If no lot has a given level, the holders of all lots above that level cannot be reassigned. The
   price of these lots increases by one (the gap heuristic of push-relabel flow algorithms).

Prices are integers bounded by the maximum weight, so the result is exact. The number of rounds grows
with that weight and with the longest chain of reassignments, not with the size of a hub.

Every maximum-weight matching satisfies the three conditions at the same final prices. The prices
therefore also identify *tied* bidders: those assigned differently in another matching of equal weight.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations, count

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    expr,
    lit,
    posexplode,
    struct,
    when,
)

from deskferry.functions.digests import serialize_row
from deskferry.operators.aggregates import with_group_totals
from deskferry.operators.components import connected_components
from deskferry.operators.joins import lookup_join
from deskferry.operators.ordering import DistributedWindow, sum_preceding
from deskferry.operators.reachability import strongly_connected_components
from deskferry.operators.rows import union_all
from deskferry.scratch import materialize, materialize_with_metrics

_MEMBER_COLUMNS = ["market", "hub", "weight", "is_bidder", "id"]
_UNASSIGNED_CONDITION = "lot IS NULL AND value > 0"


def _compute_hub_prices(members: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return each hub's bidders and best lots, with the price and level of those lots as ``best``."""
    lot_prices = assignments.selectExpr(
        "false AS is_bidder", "lot AS id", "price", "level"
    )
    own_price_sql = "IF(is_bidder, NULL, struct(coalesce(price, 0L) AS price, coalesce(level, 0) AS level)) AS own"
    priced = members.join(lot_prices, ["is_bidder", "id"], "left").selectExpr(
        *_MEMBER_COLUMNS, own_price_sql
    )
    return (
        with_group_totals(priced, "id", ["hub"], ["min(own) AS best"])
        .where("is_bidder OR own = best")
        .drop("own")
    )


def _select_best_hubs(quoted: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return each ``bidder``'s best ``hub`` with its ``value``, ``level`` and ``weight``, and the bidder's current ``lot``."""
    candidates = quoted.where("is_bidder").selectExpr(
        "*", "best.price - weight AS loss"
    )
    best = candidates.groupBy("id").agg(
        expr("min(struct(loss, best.level, hub, weight, best.price, market)) AS best")
    )
    best_hubs = best.selectExpr("id AS bidder", "-best.loss AS value", "best.*")
    return best_hubs.join(
        assignments.selectExpr("bidder", "lot", "struct(weight, price) AS holding"),
        "bidder",
        "left",
    )


def _generate_bids(quoted: DataFrame, choices: DataFrame) -> DataFrame:
    """Pair each unassigned bidder with a distinct ``lot`` of its hub, until the hub's best lots run out."""
    unassigned = choices.where(_UNASSIGNED_CONDITION).selectExpr(
        "hub",
        "true AS is_bidder",
        "bidder AS id",
        "struct(market, bidder, weight, price, value, level) AS bid",
    )
    bidders_and_lots = union_all(
        [unassigned, quoted.where("NOT is_bidder").select("hub", "is_bidder", "id")]
    )
    ranked = (
        DistributedWindow.of(bidders_and_lots, ["hub", "is_bidder"], ["id"])
        .with_columns(place=sum_preceding("1"))
        .rows()
    )
    paired = ranked.groupBy("hub", "place").agg(
        expr("max(IF(is_bidder, NULL, id)) AS lot"), expr("max(bid) AS bid")
    )
    return paired.where("lot IS NOT NULL AND bid IS NOT NULL").select("lot", "bid.*")


def _award(bids: DataFrame, choices: DataFrame) -> DataFrame:
    """Materialize the assignments after a round: ``lot``, ``market``, ``bidder``, ``weight``, ``price`` and ``level``."""
    # A holder with no gain at this price can release its lot immediately, as if an unassigned lot were available.
    holders = choices.where("lot IS NOT NULL").selectExpr(
        "lot",
        "market",
        "bidder",
        "holding.*",
        "value",
        "IF(value > 0, level, 0) AS level",
        "true AS holds",
    )
    all_bids = holders.unionByName(bids.withColumn("holds", lit(False)))
    winner_sql = "max_by(struct(market, bidder, weight, price, level + 1 AS level), struct(level, holds, value, ~bidder))"
    winners = (
        all_bids.groupBy("lot").agg(expr(f"{winner_sql} AS won")).select("lot", "won.*")
    )
    # A level increases by at most one per round, which bounds the size of the collected set.
    assignments, metrics = materialize_with_metrics(
        materialize, winners, levels="collect_set(level)"
    )
    above_gap = (
        f"level > {next(level for level in count(1) if level not in metrics['levels'])}"
    )
    return assignments.withColumns(
        {
            "price": expr(f"price + int({above_gap})"),
            "level": expr(f"IF({above_gap}, 1, level)"),
        }
    )


def _run_bidding_rounds(members: DataFrame) -> DataFrame:
    assignments = members.limit(0).selectExpr(
        "id AS lot", "market", "id AS bidder", "weight", "0L AS price", "0 AS level"
    )
    converged = []
    for completed_rounds in count():
        quoted = materialize(_compute_hub_prices(members, assignments))
        choices, metrics = materialize_with_metrics(
            materialize,
            _select_best_hubs(quoted, assignments),
            waiting=f"count_if({_UNASSIGNED_CONDITION})",
        )
        if not metrics["waiting"]:
            return union_all([*converged, assignments]).select(
                "bidder", "lot", "weight", "price"
            )
        # Pruning converged markets costs an extra pass, so only do it after 1, 2, 4, ... rounds.
        if completed_rounds.bit_count() == 1:
            active_markets = {
                "market": materialize(
                    choices.where(_UNASSIGNED_CONDITION)
                    .selectExpr("market", "true AS busy")
                    .distinct()
                )
            }
            converged.append(
                lookup_join(assignments, "lot", active_markets, "left").where(
                    "busy IS NULL"
                )
            )
            members = materialize(
                lookup_join(members, "id", active_markets).select(*_MEMBER_COLUMNS)
            )
            quoted = lookup_join(quoted, "id", active_markets)
            choices = lookup_join(choices, "bidder", active_markets)
        assignments = _award(_generate_bids(quoted, choices), choices)


def run_auction(members: DataFrame) -> DataFrame:
    """Return a deterministic maximum-weight matching as ``bidder``, ``lot`` and ``weight``.

    ``members`` must be materialized, with one row per ``hub`` and member (``is_bidder``, ``id``). Each hub
    has both bidders and lots, and a single small integer ``weight``. Hubs that share a member must have the
    same ``market``. A market drops out of the auction once none of its bidders needs to bid.
    """
    return _run_bidding_rounds(members).drop("price")


def _node_sql(bidder_sql: str = "bigint(NULL)", is_hub: bool = False) -> str:
    """Build the SQL for a graph node: a bidder with its lot, the row's hub, or by default the source/sink node."""
    return f"struct({bidder_sql} AS bidder, IF({is_hub}, hub, NULL) AS hub)"


def _build_zero_cost_edges(members: DataFrame, assignments: DataFrame) -> DataFrame:
    """Build edges for zero-cost reassignments: from a bidder to each of its best hubs, and on to their cheapest lots.

    A path leaves the source/sink node through a bidder that is unassigned or whose lot has price 0. It
    returns there through an unassigned lot, or through a holder that gains nothing from its lot.
    """
    unpivot_sql = "stack(2, true, bidder, false, lot) AS (side, id)"
    member_assignments = assignments.selectExpr(
        unpivot_sql, "struct(bidder, weight, price) AS own"
    )
    keyed = members.selectExpr("*", "struct(is_bidder AS side, id) AS member")
    joined = lookup_join(
        keyed,
        "hub",
        {"member": member_assignments.selectExpr("struct(side, id) AS member", "own")},
        "left",
    )
    price_exprs = [
        "own.bidder AS holder",
        "coalesce(own.price, 0) AS price",
        "coalesce(own.weight - own.price, 0) AS gain",
    ]
    priced = materialize(joined.selectExpr(*_MEMBER_COLUMNS, *price_exprs))
    quoted = with_group_totals(
        priced, "id", ["hub"], ["min(IF(is_bidder, NULL, price)) AS best"]
    )
    bidder_node = _node_sql("id")
    hub_node = _node_sql(is_hub=True)
    source_sink_node = _node_sql()
    edge_rules = {
        "is_bidder AND weight - best = gain": (bidder_node, hub_node),
        "NOT is_bidder AND price = best": (hub_node, _node_sql("holder")),
        "is_bidder AND price = 0": (source_sink_node, bidder_node),
        "is_bidder AND gain = 0 AND holder IS NOT NULL": (
            bidder_node,
            source_sink_node,
        ),
    }
    edges_sql = ", ".join(
        f"IF({condition}, struct({src} AS src, {dst} AS dst), NULL)"
        for condition, (src, dst) in edge_rules.items()
    )
    return quoted.selectExpr(f"inline(array({edges_sql}))")


def _find_tied_bidders(members: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return each ``bidder`` on a zero-cost cycle that contains at least one other non-hub node."""
    nodes = materialize(
        strongly_connected_components(
            _build_zero_cost_edges(members, assignments)
        ).where("node.hub IS NULL")
    )
    cycle_nodes = with_group_totals(
        nodes, "node", ["component"], ["count(1) AS size"], having="size > 1"
    )
    return cycle_nodes.select("node.bidder").dropna()


def match_pairs(pairs: DataFrame) -> DataFrame:
    """Return a maximum-weight one-to-one matching of the candidate pairs (``old_id``, ``new_id``, ``weight``).

    Weights are small integers. Pairs with a null or a non-positive weight are never
    selected, and duplicate pairs use their highest weight.
    """
    grouped_pairs = (
        pairs.select("old_id", "new_id", "weight").dropna().groupBy("old_id", "new_id")
    )
    members = grouped_pairs.agg(expr("bigint(max(weight)) AS weight")).selectExpr(
        "0 AS market",
        "struct(old_id, new_id) AS hub",
        "weight",
        "stack(2, true, bigint(old_id), false, bigint(new_id)) AS (is_bidder, id)",
    )
    return run_auction(materialize(members)).toDF("old_id", "new_id", "weight")


def match_in_hubs(members: DataFrame) -> DataFrame:
    """Derive the markets for distinct rows of ``hub``, ``weight``, ``is_bidder`` and ``id``, then call ``run_auction``.

    A member may belong to any number of hubs. Hubs without bidders, lots or a positive weight are excluded.
    """
    valid_members = materialize(
        members.select("hub", "weight", "is_bidder", "id").dropna().where("weight > 0")
    )
    agg_exprs = [
        "min(IF(is_bidder, id, NULL)) AS lowest",
        "count_if(NOT is_bidder) AS lots",
    ]
    labeled = materialize(
        with_group_totals(
            valid_members,
            "id",
            ["hub"],
            agg_exprs,
            having="lowest IS NOT NULL AND lots > 0",
        )
    )
    with_market = materialize(
        with_group_totals(
            labeled, "hub", ["is_bidder", "id"], ["min(lowest) AS market"]
        )
    )
    components = materialize(
        connected_components(with_market.select("market", "lowest")).toDF(
            "market", "component"
        )
    )
    joined = lookup_join(with_market, "id", {"market": components}, "left")
    return run_auction(
        materialize(
            joined.withColumn("market", coalesce("component", "market")).select(
                *_MEMBER_COLUMNS
            )
        )
    )


def _build_hub_memberships(
    rows: DataFrame, keys: Sequence[str], bonuses: Mapping[str, int], *carried: str
) -> DataFrame:
    """Build a hub for each key and subset of bonus columns on which both sides match, labeled by its lowest bidder id."""
    bonus_subsets = [
        subset
        for size in range(len(bonuses) + 1)
        for subset in combinations(bonuses, size)
    ]
    weighted_keys = [
        struct(
            when(
                expr(" AND ".join(f"`{name}` IS NOT NULL" for name in names)),
                serialize_row(names),
            ).alias("values"),
            lit(1 + sum(bonuses[name] for name in names[1:]))
            .cast("long")
            .alias("weight"),
        )
        for names in ([key, *subset] for key in keys for subset in bonus_subsets)
    ]
    exploded = rows.select(
        "is_bidder",
        "id",
        *carried,
        posexplode(array(*weighted_keys)).alias("kind", "offer"),
    )
    exploded = exploded.select("is_bidder", "id", *carried, "kind", "offer.*").where(
        "values IS NOT NULL"
    )
    agg_exprs = [
        "min(IF(is_bidder, id, NULL)) AS lowest",
        "count_if(NOT is_bidder) AS lots",
    ]
    memberships = with_group_totals(
        exploded,
        "id",
        ["kind", "values"],
        agg_exprs,
        having="lowest IS NOT NULL AND lots > 0",
    )
    return memberships.selectExpr(
        *carried, "struct(kind, lowest) AS hub", "weight", "is_bidder", "id"
    )


def _assign_markets(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows that have candidates, with the lowest bidder id in their connected component as ``market``."""
    hubs = (
        _build_hub_memberships(rows, keys, {})
        .groupBy("is_bidder", "id")
        .agg(expr("collect_set(hub.lowest) AS hubs"))
    )
    with_market = materialize(
        rows.join(hubs, ["is_bidder", "id"]).withColumn("market", array_min("hubs"))
    )
    components = materialize(
        connected_components(with_market.selectExpr("market", "explode(hubs)")).toDF(
            "market", "component"
        )
    )
    joined = lookup_join(with_market, "id", {"market": components}, "left")
    return joined.select(*rows.columns, coalesce("component", "market").alias("market"))


def match_by_keys(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    bonuses: Mapping[str, int],
    mark_ties: bool = False,
) -> DataFrame:
    """Match the rows of two tables with unique ``id``s one to one, maximizing the total weight.

    Two rows are candidates if they match on any of the ``keys``. A pair's weight is 1, plus the positive
    bonus of each ``bonuses`` column on which they also match. Nulls never match.

    Returns one row per ``old_id`` that has candidates, with the ``new_id`` and ``weight`` of its match, or
    nulls if unmatched. ``group_id`` is the lowest source id connected to it through shared candidates.
    ``mark_ties`` adds ``tied``: whether another matching of equal weight assigns the row differently, or not at all.
    """
    combined = union_all(
        [
            source.withColumn("is_bidder", lit(True)),
            target.withColumn("is_bidder", lit(False)),
        ]
    )
    with_market = _assign_markets(
        materialize(combined.select("is_bidder", "id", *keys, *bonuses)), keys
    )
    bonus_exprs = (
        f"IF(count(`{name}`) = 2 AND min(`{name}`) = max(`{name}`), {bonus:d}, 0)"
        for name, bonus in bonuses.items()
    )
    agg_exprs = [
        "count(1) AS size",
        "max(IF(is_bidder, NULL, id)) AS new_id",
        f"{' + '.join(['1L', *bonus_exprs])} AS weight",
    ]
    markets = materialize(with_market.groupBy("market").agg(*map(expr, agg_exprs)))
    # Most markets contain a single pair and can skip the auction.
    direct_matches = markets.where("size = 2").selectExpr(
        "market AS old_id", "market AS group_id", "new_id", "weight"
    )
    ambiguous_rows = materialize(
        lookup_join(
            with_market,
            "id",
            {"market": materialize(markets.where("size > 2").select("market"))},
        )
    )
    members = materialize(
        _build_hub_memberships(ambiguous_rows, keys, bonuses, "market")
    )
    assignments = _run_bidding_rounds(members)
    groups = ambiguous_rows.where("is_bidder").selectExpr(
        "id AS old_id", "market AS group_id"
    )
    matched = direct_matches.unionByName(
        groups.join(
            assignments.drop("price").toDF("old_id", "new_id", "weight"),
            "old_id",
            "left",
        )
    )
    if not mark_ties:
        return matched
    tied = _find_tied_bidders(members, materialize(assignments)).selectExpr(
        "bidder AS old_id", "true AS tied"
    )
    return matched.join(tied, "old_id", "left").fillna({"tied": False})
