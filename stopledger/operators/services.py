"""Operators on the bus services that lookups report for each stop."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopledger.functions.text import split_comma_list
from stopledger.operators.components import connected_components
from stopledger.operators.corrections import LOOKUP_ORDER
from stopledger.operators.ranking import get_latest_per_key
from stopledger.operators.sequences import OrderedGroups
from stopledger.operators.skew import salted_join
from stopledger.operators.snapshots import filter_valid_codes
from stopledger.workspace import stage


def get_current_services(results: DataFrame) -> DataFrame:
    """Return each ``code`` with the ``services`` array from its latest successful result."""
    latest = get_latest_per_key(
        filter_valid_codes(results.filter("success")),
        ["code"],
        LOOKUP_ORDER,
        ["bus_services"],
    )
    return latest.select("code", split_comma_list("bus_services").alias("services"))


def explode_services(results: DataFrame) -> DataFrame:
    """Return one row per code and current service, with the service's 1-based ``position`` in the list."""
    exploded = get_current_services(results).select(
        "code", F.posexplode("services").alias("index", "service")
    )
    return exploded.select("code", "service", (F.col("index") + 1).alias("position"))


def detect_service_changes(results: DataFrame) -> DataFrame:
    """Find the services each result added or dropped relative to the code's previous non-empty service list."""
    successful = filter_valid_codes(results.filter("success")).select(
        "code", *LOOKUP_ORDER, "bus_services"
    )
    non_empty = successful.filter(
        F.col("bus_services").rlike(r"[^,\p{IsWhite_Space}]")
    ).distinct()
    with_previous = OrderedGroups.by_range(
        non_empty, ["code"], LOOKUP_ORDER
    ).with_preceding(earlier=F.struct("result_id", "bus_services"))
    changed = with_previous.filter(
        F.col("bus_services") != F.col("earlier.bus_services")
    ).select(
        "result_id",
        "code",
        F.col("earlier.result_id").alias("previous_result_id"),
        split_comma_list("earlier.bus_services").alias("before"),
        split_comma_list("bus_services").alias("after"),
    )
    differences = F.concat(
        _diff_services("after", "before", "added"),
        _diff_services("before", "after", "dropped"),
    )
    return changed.select("*", F.inline(differences)).select(
        "result_id", "service", "code", "previous_result_id", "change_type"
    )


def find_service_networks(results: DataFrame) -> DataFrame:
    """Assign each code to a network: a connected component of stops sharing services, identified by its minimum code.

    Only services are graph nodes: each stop adds an edge from its minimum service to each of its services. A service
    that covers a third of all stops is then a single node with few distinct edges rather than a clique.
    """
    stops = stage(
        get_current_services(results).withColumn("node", F.array_min("services"))
    )
    served_stops = stops.filter(F.col("node").isNotNull())
    components = connected_components(
        served_stops.select(F.col("node").alias("a"), F.explode("services").alias("b"))
    )

    node_stats = served_stops.groupBy("node").agg(
        F.min("code").alias("least_code"), F.count("*").alias("stops")
    )
    node_components = node_stats.join(components, "node", "full_outer")
    services = stage(
        node_components.withColumn("component", F.coalesce("component", "node"))
    )
    network_stats = services.groupBy("component").agg(
        F.min("least_code").alias("network_id"),
        F.sum("stops").alias("stop_count"),
        F.count("*").alias("service_count"),
    )
    network_lookup = salted_join(
        services.select("component", "node"), network_stats, ["component"], "inner"
    )
    return salted_join(stops.select("node", "code"), network_lookup, ["node"]).select(
        "code",
        F.coalesce("network_id", "code").alias("network_id"),
        F.coalesce("stop_count", F.lit(1)).alias("stop_count"),
        F.coalesce("service_count", F.lit(0)).alias("service_count"),
    )


def _diff_services(left_column: str, right_column: str, change_type: str) -> Column:
    return F.transform(
        F.array_except(left_column, right_column),
        lambda service: F.struct(
            service.alias("service"), F.lit(change_type).alias("change_type")
        ),
    )
