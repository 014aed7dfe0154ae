"""Exact DBSCAN (Ester, Kriegel, Sander and Xu, 1996) and neighbour queries over all customers.

A customer is *core* if at least ``min_neighbors`` customers, itself included, lie within the
radius, *border* if it lies within the radius of a core customer, and otherwise *noise*. Identical
vectors are deduplicated for the neighbour search, however many customers share them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from returnrisk.config import DetectorSettings
from returnrisk.functions.columns import literal, named_columns
from returnrisk.operators.joins import lookup_join
from returnrisk.operators.neighbors import (
    find_nearest_neighbors,
    find_radius_components,
    sum_weights_within_radius,
)
from returnrisk.session import materialize

# Use a hash as the leading sort key so that Spark can avoid comparing whole arrays.
_VECTOR_HASH = "xxhash64(vector)"


def radius_neighbor_counts(
    vectors: DataFrame, radius: float = DetectorSettings.radius
) -> DataFrame:
    """Return each customer's exact neighbour count within ``radius``, itself included."""
    grouped_by_vector = vectors.groupBy(*named_columns(hashed=_VECTOR_HASH), "vector")
    points_df = materialize(
        grouped_by_vector.agg(
            *named_columns(id="min(customer_id)", weight="count(*)")
        ).drop("hashed")
    )
    counts_df = sum_weights_within_radius(points_df, radius).join(
        points_df.select("id", "vector"), "id"
    )
    return lookup_join(vectors, counts_df, "vector").selectExpr(
        "customer_id", "weight AS neighbors"
    )


def _cap_duplicate_vectors(vectors: DataFrame, max_copies: int) -> DataFrame:
    """Return (id, vector, copy) for the ``max_copies`` lowest customer ids per distinct vector.

    Further duplicates cannot change any point's ``max_copies`` nearest neighbours. Spark applies
    the limit in each task before the shuffle, so even a heavily skewed vector, such as one shared
    by a third of all customers, stays cheap.
    """
    vector_window = Window.partitionBy(F.expr(_VECTOR_HASH), "vector")
    copy_number = F.row_number().over(vector_window.orderBy("customer_id"))
    numbered_df = vectors.select(
        F.col("customer_id").alias("id"), "vector", copy_number.alias("copy")
    )
    return materialize(numbered_df.filter(f"copy <= {max_copies}"))


def role_at_radius(radius: str) -> str:
    """Return a SQL expression for the role at ``radius``, using ``Neighborhoods.radii`` columns."""
    return (
        f"CASE WHEN core_radius <= {radius} THEN 'core'"
        f" WHEN border_radius <= {radius} THEN 'border' ELSE 'noise' END"
    )


class Neighborhoods:
    """The k-nearest neighbours needed to determine every customer's role at each of ``radii``.

    A non-core customer has fewer than ``min_neighbors`` neighbours, so k = ``min_neighbors`` is
    sufficient. Larger neighbourhoods are never enumerated or counted.
    """

    def __init__(self, vectors: DataFrame, radii: Sequence[float], min_neighbors: int):
        points_df = _cap_duplicate_vectors(vectors, min_neighbors)
        self.min_neighbors = min_neighbors
        self.points = points_df.filter("copy = 1").drop("copy")
        self.nearest = materialize(
            find_nearest_neighbors(
                points_df, min_neighbors, limit=max(radii), skip_within=min(radii)
            )
        )

    def radii(self) -> DataFrame:
        """Return each distinct vector with the minimum radii at which it is core and non-noise.

        Points that the search skipped because they are known to be core get 0 for both.
        """
        core_radius_expr = (
            f"if(count(*) = {self.min_neighbors}, max(distance), double('inf'))"
        )
        neighbor_radii_df = self.nearest.groupBy(F.col("id").alias("neighbor_id")).agg(
            *named_columns(theirs=core_radius_expr)
        )
        radii_df = (
            lookup_join(self.nearest, neighbor_radii_df, "neighbor_id")
            .groupBy("id")
            .agg(
                *named_columns(
                    core_radius=core_radius_expr,
                    border_radius="min(greatest(distance, theirs))",
                )
            )
        )
        return self.points.join(radii_df, "id", "left").fillna(
            0, ["core_radius", "border_radius"]
        )


def density_radii(
    vectors: DataFrame, radii: Sequence[float], min_neighbors: int
) -> DataFrame:
    """Add the columns that ``role_at_radius`` needs to derive the role at any of ``radii``."""
    radii_df = Neighborhoods(vectors, radii, min_neighbors).radii()
    return lookup_join(vectors, radii_df.drop("id"), "vector")


def dbscan_outliers(
    vectors: DataFrame, settings: DetectorSettings = DetectorSettings()
) -> DataFrame:
    """Return each customer's DBSCAN role and an anomaly flag that is true for noise."""
    role_expr = role_at_radius(literal(float(settings.radius)))
    return density_radii(vectors, [settings.radius], settings.min_neighbors).select(
        "customer_id",
        *named_columns(role=role_expr, dbscan_anomaly=f"{role_expr} = 'noise'"),
    )


def dbscan_clusters(
    vectors: DataFrame, settings: DetectorSettings = DetectorSettings()
) -> DataFrame:
    """Return each customer's role, cluster id and cluster size; the last two are null for noise.

    A cluster's id is the lowest id among its core customers. A border customer adjacent to several
    clusters is assigned to the one with the lowest id.
    """
    neighborhoods = Neighborhoods(vectors, [settings.radius], settings.min_neighbors)
    role_cols = named_columns(role=role_at_radius(literal(float(settings.radius))))
    points_df = materialize(neighborhoods.radii().select("id", "vector", *role_cols))

    components_df = materialize(
        find_radius_components(points_df.filter("role = 'core'"), settings.radius)
    )
    cluster_ids_df = components_df.groupBy("component").agg(
        *named_columns(cluster_id="min(id)")
    )
    core_df = lookup_join(components_df, cluster_ids_df, "component").select(
        "id", "cluster_id"
    )
    border_neighbors_df = lookup_join(
        neighborhoods.nearest.join(points_df.filter("role = 'border'"), "id", "semi"),
        core_df.withColumnRenamed("id", "neighbor_id"),
        "neighbor_id",
    )
    border_df = border_neighbors_df.groupBy("id").agg(
        *named_columns(cluster_id="min(cluster_id)")
    )

    assignments_df = points_df.join(core_df.unionByName(border_df), "id", "left")
    members_df = materialize(
        lookup_join(vectors, assignments_df, "vector").select(
            "customer_id", "role", "cluster_id"
        )
    )
    sizes_df = members_df.groupBy("cluster_id").agg(
        *named_columns(cluster_size="count(*)")
    )
    return lookup_join(members_df, sizes_df, "cluster_id").select(
        *members_df.columns, "cluster_size"
    )


def nearest_customers(vectors: DataFrame, k: int = 5) -> DataFrame:
    """Return each customer's exact ``k`` nearest neighbours, ranked by ``position``.

    Ties in distance are broken by the lower id.
    """
    points_df = _cap_duplicate_vectors(vectors, k + 1)
    neighbors_df = find_nearest_neighbors(points_df, k + 1)
    neighbor_lists_df = neighbors_df.groupBy("id").agg(
        *named_columns(
            nearest="sort_array(collect_list(struct(distance, neighbor_id)))"
        )
    )
    top_k_expr = (
        f"slice(filter(nearest, other -> other.neighbor_id != customer_id), 1, {k})"
    )
    return (
        lookup_join(
            vectors,
            points_df.filter("copy = 1").join(neighbor_lists_df, "id"),
            "vector",
        )
        .selectExpr("customer_id", f"posexplode({top_k_expr}) AS (index, other)")
        .selectExpr(
            "customer_id",
            "index + 1 AS position",
            "other.neighbor_id",
            "other.distance",
        )
    )
