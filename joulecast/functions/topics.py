"""Slash-separated message topics and wildcard subscriptions."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from joulecast.schemas import TOPIC_LEVELS

# Default topics. Devices publish under the metric root; the rest are internal to the broker.
METRIC_ROOT = "ecc/metrics"
METRIC_SUBSCRIPTION = "ecc/metrics/#"
RAW_STREAM_TOPIC = "metrics.raw.stream"
RAW_BATCH_TOPIC = "metrics.raw.batch"
CLEAN_TOPIC = "metrics.clean"
DEAD_LETTER_TOPIC = "errors.dlq"


def matches_subscription(topic: Column, subscription: str) -> Column:
    """Check whether a topic matches an MQTT subscription.

    ``+`` matches one level, which may be empty. A trailing ``#`` matches all remaining levels.
    """
    levels = subscription.split("/")
    if "#" in levels[:-1] or any(
        len(level) > 1 and set(level) & {"+", "#"} for level in levels
    ):
        raise ValueError(
            f"A wildcard must fill its level, and '#' come last: {subscription!r}"
        )
    level_patterns = [
        "[^/]*" if level == "+" else re.escape(level)
        for level in levels
        if level != "#"
    ]
    pattern = "/".join(level_patterns)
    if levels[-1] == "#":
        pattern += "(?:/.*)?" if level_patterns else ".*"
    return topic.rlike(rf"(?s)\A{pattern}\z")


def build_metric_topic(root: str = METRIC_ROOT) -> Column:
    """Build the topic of a metric record, or null if any of its five levels is null."""
    parts = [part for level in TOPIC_LEVELS for part in (F.lit("/"), F.col(level))]
    return F.concat(F.lit(root), *parts)


def parse_metric_topic(topic: Column, root: str = METRIC_ROOT) -> Column:
    """Return the five non-empty levels under ``root`` as an array, or null for any other topic."""
    is_well_formed = topic.rlike(
        rf"\A{re.escape(root)}(?:/[^/]+){{{len(TOPIC_LEVELS)}}}\z"
    )
    return F.when(is_well_formed, F.split(F.substr(topic, F.lit(len(root) + 2)), "/"))
