"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.operators.kernels import find_component_roots
from quotemill.sources.scratch import materialize, materialize_to_storage

# Contraction stops once at most this many edges remain, few enough to fit in a single task.
EDGES_PER_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list ``(a, b)`` with its connected ``component``.

    In each iteration, every node picks the lowest random priority among itself and its neighbours
    as its representative. This shrinks any graph by a constant factor on average, so even long
    chains need few iterations. Each component is identified by one of its nodes.
    """
    edges = materialize(edges.select("a", "b"))
    mappings = []
    while edges.count() > EDGES_PER_TASK:
        seed = len(mappings)
        symmetric_edges = edges.union(edges.select("b", "a"))
        representative = F.min(
            F.least(_random_priority("a", seed), _random_priority("b", seed))
        )["node"]
        representatives = materialize(
            symmetric_edges.groupBy(F.col("a").alias("node")).agg(
                representative.alias("component")
            )
        )
        mappings.append(representatives)
        edges = materialize_to_storage(_contract_edges(edges, representatives))

    schema = edges.toDF("node", "component").schema
    components = edges.repartition(1).mapInArrow(_resolve_components_locally, schema)
    for mapping in reversed(mappings):
        joined_df = mapping.join(
            components.toDF("component", "merged"), "component", "left"
        )
        components = joined_df.select(
            "node", F.coalesce("merged", "component").alias("component")
        )
    return components


def _random_priority(node: str, seed: int) -> Column:
    return F.struct(
        F.xxhash64(node, F.lit(seed)).alias("lot"), F.col(node).alias("node")
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    endpoints = F.col("of_a"), F.col("of_b")
    return (
        edges.join(representatives.toDF("a", "of_a"), "a")
        .join(representatives.toDF("b", "of_b"), "b")
        .select(F.least(*endpoints).alias("a"), F.greatest(*endpoints).alias("b"))
        .filter(F.col("a") != F.col("b"))
        .distinct()
    )


def _resolve_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        endpoints = pa.concat_arrays(
            [batch[column] for column in "ab" for batch in batches]
        )
        encoded = endpoints.dictionary_encode()
        nodes = encoded.dictionary
        roots = find_component_roots(
            len(nodes), *encoded.indices.to_numpy().reshape(2, -1)
        )
        yield pa.record_batch({"node": nodes, "component": nodes.take(roots)})
