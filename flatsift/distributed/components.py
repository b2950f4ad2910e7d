"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from flatsift.distributed.lookup import SkewAwareLookup
from flatsift.distributed.scratch import checkpoint, scratch_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row (node, component) per connected node in the undirected, two-column edge list `edges`.

    Self-loops and edges with a null endpoint are ignored. Each component is labelled with an arbitrary member.
    Each iteration merges every node into the neighbour with the lowest hash. This shrinks the graph by a constant
    factor regardless of topology, so even a long chain takes a logarithmic number of iterations.
    """
    edges = _deduplicate_edges(edges)
    labels = None
    for iteration in count():
        # Use each seed twice, as a star graph of any size contracts in two iterations with the same hash.
        representatives = SkewAwareLookup(
            _find_representatives(edges, seed=iteration // 2)
        )
        if labels is None:
            labels = representatives.table.select(
                "node", col("node").alias("component")
            )
        elif not representatives.fits_broadcast:
            # A salted join reads its input twice, which would recompute all earlier iterations.
            labels = checkpoint(labels)
        labels = _relabel(labels, "component", representatives)
        edges = _deduplicate_edges(
            _relabel(_relabel(edges, "a", representatives), "b", representatives)
        )
        if edges.isEmpty():
            return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    valid_edges = edges.toDF("a", "b").filter(col("a") != col("b"))
    return scratch_table(
        valid_edges.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        ).distinct()
    )


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    hashed_nodes = [
        struct(xxhash64(lit(seed), endpoint).alias("draw"), col(endpoint).alias("node"))
        for endpoint in ("a", "b")
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*hashed_nodes).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("leader"))


def _relabel(df: DataFrame, column: str, representatives: SkewAwareLookup) -> DataFrame:
    """Map the nodes in `column` to their representatives, applying the mapping twice if it needs no shuffle."""
    projection = [
        coalesce("_leader", name).alias(name) if name == column else name
        for name in df.columns
    ]
    for _ in range(2 if representatives.fits_broadcast else 1):
        df = representatives.join_to(
            df, [column], "left", names=[column, "_leader"]
        ).select(*projection)
    return df
