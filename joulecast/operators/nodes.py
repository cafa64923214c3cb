"""Node catalog operators: current entries, location codes, standard ids and lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joulecast.functions.numbers import finite
from joulecast.functions.places import (
    country_code,
    region_code,
    slugify,
    type_abbreviation,
)
from joulecast.operators.rows import get_first_per_key, join_dimension, add_row_number

# Default values for node attributes missing from the catalog.
NODE_DEFAULTS = {
    "source_type": "IoT",
    "country": "unknown",
    "region": "unknown",
    "grid_api": "",
    "renewable_share": 0.0,
}

NODE_ATTRIBUTES = (
    "in_catalog",
    "site",
    "region",
    "country",
    "source_type",
    "grid_api",
    "bandwidth_mbps",
    "renewable_share",
)


def _with_defaults(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    defaults = {**NODE_DEFAULTS, "in_catalog": False}
    return df.withColumns(
        {
            name: F.coalesce(name, F.lit(defaults[name]))
            for name in columns
            if name in defaults
        }
    )


def get_current_nodes(catalog: DataFrame) -> DataFrame:
    """Return each node's latest registration, flattened and with defaults filled in.

    Fields from earlier registrations are not merged in.
    """
    latest = get_first_per_key(catalog, ["node_id"], [F.desc("entry_no")])
    flattened = latest.select(
        "node_id",
        "entry_no",
        "source_type",
        "site",
        "country",
        "region",
        finite("geo_location.lat").alias("lat"),
        finite("geo_location.lon").alias("lon"),
        "subsystems",
        "network.latency_ms",
        "network.bandwidth_mbps",
        F.col("energy_context.gridAPI").alias("grid_api"),
        finite("energy_context.renewableShare").alias("renewable_share"),
    )
    return _with_defaults(flattened, flattened.columns)


def enrich_with_nodes(
    df: DataFrame, nodes: DataFrame, attributes: Sequence[str] = NODE_ATTRIBUTES
) -> DataFrame:
    """Join attributes from ``get_current_nodes`` on ``node_id``; unmatched nodes get defaults."""
    node_dim = nodes.withColumn("in_catalog", F.lit(True)).select(
        "node_id", *attributes
    )
    return _with_defaults(
        join_dimension(df.drop(*attributes), node_dim, ["node_id"]), attributes
    )


def add_site_codes(catalog: DataFrame) -> DataFrame:
    """Add ``region_slug``, ``country_code``, ``region_code`` and ``site_code`` to each entry."""
    with_codes = _with_defaults(catalog, ["country", "region"]).withColumns(
        {
            "region_slug": slugify(F.col("region")),
            "country_code": country_code(F.col("country")),
            "region_code": region_code(F.col("region")),
        }
    )
    return with_codes.withColumn(
        "site_code", F.concat_ws("-", "country_code", "region_code")
    )


def assign_node_ids(catalog: DataFrame) -> DataFrame:
    """Give each entry an id such as ``FR-LAND-NET07``, counting per type in registration order.

    Types that share an abbreviation count apart and can get the same id; ``is_clash`` marks that.
    """
    entries = _with_defaults(add_site_codes(catalog), ["source_type"]).select(
        "entry_no", "node_id", "source_type", "site_code"
    )
    assigned_id = F.format_string(
        "%s-%s%02d", "site_code", type_abbreviation(F.col("source_type")), "type_no"
    )
    numbered = add_row_number(entries, ["source_type"], ["entry_no"], "type_no")
    assigned = numbered.withColumn("assigned_id", assigned_id).drop("site_code")
    collision_flags = assigned.groupBy("assigned_id").agg(
        (F.count("*") > 1).alias("is_clash")
    )
    return assigned.join(collision_flags, "assigned_id").select(
        *assigned.columns, "is_clash"
    )
