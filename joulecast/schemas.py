"""Column names and schemas of the telemetry tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
NUMBER = DoubleType()
INSTANT = TimestampType()
COUNT = LongType()

LINK_KEY = ("src_node", "dst_node")
WINDOW_START = "window_start_ts"
LINK_WINDOW_KEY = (*LINK_KEY, WINDOW_START)
TARGETS = ("sum_energy_Wh", "sum_duration_s")
ENERGY_TARGET = TARGETS[0]
LINK_TARGET_KEY = (*LINK_KEY, "target")
METRIC_SERIES_KEY = ("node_id", "subsystem", "metric")
TOPIC_LEVELS = ("source_type", "site", *METRIC_SERIES_KEY)

# Measures reported by the sender for every transfer.
TRANSFER_MEASURES = (
    "duration_s",
    "data_amount_mb",
    "bandwidth_req_mbps",
    "throughput_mbps",
    "jitter_ms",
    "packet_loss_percent",
)

# Maps each field of a transfer's energy_results struct to its flattened column name.
ENERGY_FIELDS = {
    "total_tx_Wh": "tx_Wh",
    "total_rx_Wh": "rx_Wh",
    "total_energy_Wh": "energy_Wh",
    "MB": "effective_mb",
}

SUMMED_MEASURES = (
    "data_amount_mb",
    "effective_mb",
    "duration_s",
    "energy_Wh",
    "tx_Wh",
    "rx_Wh",
)
AVERAGED_MEASURES = (
    "bandwidth_req_mbps",
    "throughput_mbps",
    "jitter_ms",
    "packet_loss_percent",
)


def record(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with the given columns appended."""
    return StructType([*schema.fields, *record(**columns).fields])


LINK_EVENT_SCHEMA = record(
    **dict.fromkeys(("exec_unit_id", *LINK_KEY, "start_time", "end_time"), TEXT),
    **dict.fromkeys(TRANSFER_MEASURES, NUMBER),
    energy_results=record(**dict.fromkeys(ENERGY_FIELDS, NUMBER)),
)
LANDED_LINK_EVENT_SCHEMA = extend_schema(LINK_EVENT_SCHEMA, arrived_at=INSTANT)

CLEAN_EVENT_SCHEMA = record(
    **dict.fromkeys(("exec_unit_id", *LINK_KEY), TEXT),
    start_ts=INSTANT,
    end_ts=INSTANT,
    date=DateType(),
    **dict.fromkeys((*TRANSFER_MEASURES, *ENERGY_FIELDS.values()), NUMBER),
)

GOLD_SCHEMA = record(
    **dict.fromkeys(LINK_KEY, TEXT),
    date=DateType(),
    n_events=COUNT,
    **{f"sum_{measure}": NUMBER for measure in SUMMED_MEASURES},
    **{f"avg_{measure}": NUMBER for measure in AVERAGED_MEASURES},
    p50_throughput_mbps=NUMBER,
    p95_packet_loss_percent=NUMBER,
    window_start_ts=INSTANT,
    window_end_ts=INSTANT,
    energy_Wh_per_effective_mb=NUMBER,
    energy_Wh_per_s=NUMBER,
    throughput_efficiency_ratio=NUMBER,
    ingested_at_ts=INSTANT,
)

SITE_KPI_SCHEMA = record(
    site=TEXT,
    ts=INSTANT,
    **dict.fromkeys(("pue", "carbon_g_per_kwh", "temperature_c"), NUMBER),
    hour=IntegerType(),
)

LINK_PROFILE_SCHEMA = record(
    **dict.fromkeys(LINK_KEY, TEXT),
    **dict.fromkeys(
        (
            "efficiency_bias",
            "loss_bias",
            "jitter_bias",
            "tx_power_bias",
            "rx_power_bias",
        ),
        NUMBER,
    ),
)

CATALOG_ENTRY_SCHEMA = record(
    entry_no=COUNT,
    **dict.fromkeys(("node_id", "source_type", "site", "country", "region"), TEXT),
    geo_location=record(lat=NUMBER, lon=NUMBER),
    subsystems=ArrayType(TEXT),
    network=record(latency_ms=IntegerType(), bandwidth_mbps=IntegerType()),
    energy_context=record(gridAPI=TEXT, renewableShare=NUMBER),
)

NODE_METRIC_SCHEMA = record(
    **dict.fromkeys((*TOPIC_LEVELS, "ts"), TEXT),
    value=NUMBER,
    unit=TEXT,
    labels=MapType(TEXT, TEXT),
    interval_ms=COUNT,
    quality=TEXT,
)

# Maps each standard node metric to its (subsystem, unit).
STANDARD_METRICS = {
    "utilisation": ("cpu", "%"),
    "power": ("cpu", "W"),
    "channel_capacity": ("wifi", "Mbps"),
    "link_load": ("wifi", "ratio"),
    "throughput_observed": ("wifi", "Mbps"),
    "throughput_predicted": ("wifi", "Mbps"),
    "energy_per_bit_tx_adjusted": ("wifi", "J/bit"),
    "network_energy": ("wifi", "J"),
    "renewable_share": ("grid", "ratio"),
}

NODE_READING_SCHEMA = record(
    node_id=TEXT,
    ts=INSTANT,
    interval_ms=COUNT,
    seq=IntegerType(),
    **dict.fromkeys((*STANDARD_METRICS, "energy_per_bit_raw"), NUMBER),
)

DEVICE_MESSAGE_SCHEMA = record(
    message_id=COUNT, topic=TEXT, payload=BinaryType(), arrived_at=INSTANT
)

CLEAN_MESSAGE_SCHEMA = record(
    message_id=COUNT,
    **dict.fromkeys(TOPIC_LEVELS, TEXT),
    ts=INSTANT,
    value=NUMBER,
    arrived_at=INSTANT,
)
DEAD_LETTER_SCHEMA = extend_schema(DEVICE_MESSAGE_SCHEMA, reason=TEXT)

DEVICE_CHANGE_SCHEMA = record(
    device_key=TEXT, change_offset=COUNT, changed_at=INSTANT, body=TEXT
)

TEXT_LINE_SCHEMA = record(source_file=TEXT, line_no=COUNT, line=TEXT)

SCORING_REQUEST_SCHEMA = record(
    request_id=COUNT,
    received_at=INSTANT,
    features=MapType(TEXT, NUMBER),
    window_values=ArrayType(ArrayType(NUMBER)),
)

# Schemas of the tables in a telemetry data directory, each stored as <name>.parquet.
TABLE_SCHEMAS = {
    "link_events": LANDED_LINK_EVENT_SCHEMA,
    "steady_link_events": LANDED_LINK_EVENT_SCHEMA,
    "event_lines": TEXT_LINE_SCHEMA,
    "site_kpis": SITE_KPI_SCHEMA,
    "link_profiles": LINK_PROFILE_SCHEMA,
    "node_catalog": CATALOG_ENTRY_SCHEMA,
    "node_metrics": NODE_METRIC_SCHEMA,
    "node_readings": NODE_READING_SCHEMA,
    "broker_messages": DEVICE_MESSAGE_SCHEMA,
    "device_changes": DEVICE_CHANGE_SCHEMA,
    "csv_lines": TEXT_LINE_SCHEMA,
    "record_lines": TEXT_LINE_SCHEMA,
    "scoring_requests": SCORING_REQUEST_SCHEMA,
}
