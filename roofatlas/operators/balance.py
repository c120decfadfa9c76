"""Balance load across contiguous territories by reassigning border zones to neighbouring territories.

The load to transfer across each border is the least-squares flow on the territory adjacency graph (Hu, Blake and
Emerson, "An optimal migration algorithm for dynamic load balancing", 1998). Each round processes disjoint pairs of
territories in parallel, with each pair handled within one task. Only the territory graph is collected to the driver.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, collect_set, explode

from roofatlas.operators.lookup import Lookup
from roofatlas.scratch import materialize

# Stop after this many consecutive rounds that do not improve on the best assignment so far.
_MAX_STALLED_ROUNDS = 6


def _find_reachable(
    start: int, members: set[int], neighbours: dict[int, list[int]]
) -> set[int]:
    visited, frontier = {start}, {start}
    while frontier:
        frontier = {
            other for gid in frontier for other in neighbours[gid] if other in members
        } - visited
        visited |= frontier
    return visited


def _transfer_zones(pair: pd.DataFrame) -> pd.DataFrame:
    """Move about ``amount`` of load from ``donor`` to ``receiver``, starting with the zones nearest the receiver.

    Any zones that a move would disconnect from the donor are moved too, so both territories remain contiguous.
    """
    donor, receiver, amount = (
        pair[name].iloc[0] for name in ("donor", "receiver", "amount")
    )
    zones = pair.set_index("gid")
    neighbours = zones["neighbours"].map(np.ndarray.tolist).to_dict()
    loads = zones["load"].to_dict()
    coords = (
        zones["longitude"] * np.cos(np.radians(zones["latitude"].mean()))
        + 1j * zones["latitude"]
    )
    donor_dist, receiver_dist = (
        abs(coords - coords[zones["territory"] == territory].mean())
        for territory in (donor, receiver)
    )
    donor_gids = set(zones.index[zones["territory"] == donor])
    anchor_gid = donor_dist.round(9)[sorted(donor_gids)].idxmin()
    candidate_costs = (
        (receiver_dist**2 - donor_dist**2).round(9).drop(anchor_gid).to_dict()
    )

    def borders_receiver(gid: int) -> bool:
        return any(
            other in loads and other not in donor_gids for other in neighbours[gid]
        )

    while amount >= 0.5 and (
        border_gids := list(
            filter(borders_receiver, donor_gids & candidate_costs.keys())
        )
    ):
        gid = min(border_gids, key=lambda gid: (candidate_costs[gid], gid))
        del candidate_costs[gid]
        if loads[gid] < 2 * amount:
            remaining_gids = _find_reachable(anchor_gid, donor_gids - {gid}, neighbours)
            if (
                moved_load := sum(loads[other] for other in donor_gids - remaining_gids)
            ) < amount + 0.5:
                donor_gids, amount = remaining_gids, amount - moved_load
    return pair.assign(
        territory=np.where(pair["gid"].isin(donor_gids), donor, receiver)
    ).iloc[:, :-3]


def _build_territory_graph(zones: DataFrame) -> pd.DataFrame:
    """Collect each territory's ``load``, the ``mean`` load of its landmass, and its adjacency list (``across``)."""
    neighbour_df = zones.select(
        col("gid").alias("neighbour"), col("territory").alias("across")
    )
    borders = zones.select("territory", explode("neighbours").alias("neighbour")).join(
        neighbour_df, "neighbour"
    )
    totals = zones.groupBy("territory", "landmass").agg(F.sum("load").alias("load"))
    graph = totals.join(
        borders.groupBy("territory").agg(collect_set("across").alias("across")),
        "territory",
    )
    territories = graph.toArrow().to_pandas().set_index("territory").sort_index()
    return territories.assign(
        mean=territories.groupby("landmass")["load"].transform("mean")
    )


def _plan_transfers(
    territories: pd.DataFrame, excluded_pairs: set[frozenset]
) -> list[tuple[int, int, float]]:
    """Return (donor, receiver, amount) for the largest flows between disjoint pairs, skipping `excluded_pairs`."""
    ids = territories.index.tolist()
    adjacency = np.array(
        [np.isin(ids, neighbours) for neighbours in territories["across"]], float
    )
    excess = (territories["load"] - territories["mean"]).to_numpy()
    potentials = np.linalg.lstsq(np.diag(adjacency.sum(1)) - adjacency, excess)[0]
    flows = (adjacency * (potentials[:, None] - potentials)).round(6)
    transfers = []
    matched = set()
    for a, b in sorted(zip(*np.nonzero(flows >= 0.5)), key=lambda edge: -flows[edge]):
        if not {a, b} & matched and frozenset((ids[a], ids[b])) not in excluded_pairs:
            transfers.append((ids[a], ids[b], float(flows[a, b])))
            matched |= {a, b}
    return transfers


def _apply_transfers(
    zones: DataFrame, transfers: list[tuple[int, int, float]]
) -> DataFrame:
    rows = pd.DataFrame(
        [(territory, *transfer) for transfer in transfers for territory in transfer[:2]]
    )
    plan_df = zones.sparkSession.createDataFrame(
        rows, "territory long, donor long, receiver long, amount double"
    )
    joined_df = (
        Lookup.of_stored(plan_df)
        .join(zones, ["territory"], "left")
        .select(*zones.columns, *plan_df.columns[1:])
    )
    reassigned_df = (
        joined_df.where("donor IS NOT NULL")
        .groupBy("donor")
        .applyInPandas(_transfer_zones, zones.schema)
    )
    return materialize(
        reassigned_df.union(joined_df.where("donor IS NULL").select(*zones.columns))
    )


def balance_territories(
    zones: DataFrame, edges: DataFrame, tolerance: float
) -> DataFrame:
    """Assign each ``gid`` a ``territory`` so that every load is within `tolerance` of the mean for its ``landmass``.

    `zones` must also have ``load``, ``longitude`` and ``latitude``, and `edges` lists every ``neighbour`` of each
    ``gid``. If zones are too few or their loads too large to meet the tolerance, the best assignment found is returned.
    """
    adjacency_df = edges.groupBy("gid").agg(
        collect_list("neighbour").alias("neighbours")
    )
    zones = zones.select(
        "gid", "territory", "landmass", "load", "longitude", "latitude"
    ).join(adjacency_df, "gid", "left")
    zones, history, transfers = materialize(zones), [], []
    while True:
        territories = _build_territory_graph(zones)
        deviations = abs(territories["load"] / territories["mean"] - 1).to_numpy()
        history.append(
            (
                np.square(np.maximum(deviations - tolerance, 0)).sum(),
                len(history),
                zones,
            )
        )
        best_penalty, best_round, best_zones = min(history)
        if not best_penalty or len(history) - best_round > _MAX_STALLED_ROUNDS:
            return best_zones.select("gid", "territory")
        transfers = _plan_transfers(
            territories, {frozenset(transfer[:2]) for transfer in transfers}
        )
        zones = _apply_transfers(zones, transfers) if transfers else zones
