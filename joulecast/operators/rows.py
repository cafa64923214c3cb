"""General-purpose row operators designed to tolerate heavily skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StructType

from joulecast.functions.numbers import finite
from joulecast.session import fits_broadcast, materialize

_COPIES_PER_BLOCK = 10_000
_NUM_SALT_BUCKETS = 16


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, such as parsed text, so that each is evaluated once per row.

    Catalyst pushes a filter below a projection by inlining the projected expression wherever
    the filter references it. A generator acts as a barrier to this predicate pushdown.
    """
    values = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", F.inline(F.array(values)))


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Configure the session to accept duplicate JSON keys, which Spark rejects by default."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def with_json_object(
    df: DataFrame, text: Column, field_names: Sequence[str]
) -> DataFrame:
    """Parse the requested JSON fields into ``fields``; null unless ``text`` is exactly one object.

    Spark's parser ignores trailing content after the first value. To detect it, the text is parsed
    as the first element of an array, and a sentinel (the text's hash) must be the second element.
    For duplicate keys, the last value is kept.
    """
    allow_duplicate_json_keys(df.sparkSession)
    sentinel = F.xxhash64(text)
    parsed_array = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    )
    is_single_value = F.try_variant_get("_sealed", "$[1]", "long") == sentinel
    fields_ddl = ", ".join(
        f"{escaped(name)}: variant" for name in dict.fromkeys(field_names)
    )
    fields = F.when(
        is_single_value, F.try_variant_get("_sealed", "$[0]", f"struct<{fields_ddl}>")
    )
    return evaluate_once(df.withColumn("_sealed", parsed_array), fields=fields).drop(
        "_sealed"
    )


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in all floating-point columns and struct fields."""

    def sanitize(value: Column, data_type: DataType) -> Column:
        if isinstance(data_type, StructType):
            fields = [
                sanitize(value[f.name], f.dataType).alias(f.name) for f in data_type
            ]
            return F.when(value.isNotNull(), F.struct(*fields))
        return (
            finite(value) if isinstance(data_type, (DoubleType, FloatType)) else value
        )

    return df.select(
        [sanitize(named(f.name), f.dataType).alias(f.name) for f in df.schema]
    )


def escaped(name: str) -> str:
    """Quote a column name with backticks so that dots are not parsed as nested field access."""
    return f"`{name.replace('`', '``')}`"


def named(name: str) -> Column:
    """Return the column with this literal name, escaping any special characters."""
    return F.col(escaped(name))


def asc_nulls_last(*names: str) -> list[Column]:
    """Return ascending, nulls-last sort expressions for the given columns."""
    return [F.asc_nulls_last(escaped(name)) for name in names]


def min_row_struct(*names: str) -> Column:
    """Aggregate the given columns into a struct of the row that sorts first, with nulls last."""
    fields = []
    for name in names:
        fields += [F.isnull(name).alias(f"{name}_is_null"), F.col(name)]
    return F.min(F.struct(*fields))


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in ``order``. Null is treated as a regular key.

    Spark plans this as a partial window group limit before the shuffle: each input partition
    emits one row per key, so hot keys are reduced on the map side.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def aggregate_with_total(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate per non-null key and add a grand total with a null key, even for empty input.

    An all-null placeholder row guarantees the total, so the aggregates must ignore nulls.
    """
    null_row = df.sparkSession.range(1, numPartitions=1).select(F.lit(None).alias(key))
    grouped = df.unionByName(null_row, allowMissingColumns=True).rollup(key)
    totals = grouped.agg(*aggregates, (F.grouping(key) == 1).alias("_is_total"))
    return totals.filter(F.col("_is_total") | F.isnotnull(key)).drop("_is_total")


def isin_with_pushdown(name: str, values: Iterable[int]) -> Column:
    """Build an IN predicate on an integer column that Parquet can use for page skipping."""
    in_list = ", ".join(f"{value:d}" for value in values)
    return F.expr(f"{escaped(name)} IN ({in_list})") if in_list else F.lit(False)


def join_dimension(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join a dimension with unique keys to a fact table or stream that may be skewed.

    The dimension is broadcast if it fits the session's threshold. Otherwise the join is salted,
    which spreads each key across partitions and forces a dedicated shuffle on both sides. Adaptive
    query execution needs those shuffles to split any partitions that are still skewed.
    """
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), list(keys), "left")
    salted_facts = facts.withColumn(
        "_salt", F.pmod(F.spark_partition_id(), _NUM_SALT_BUCKETS)
    )
    replicated_dim = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALT_BUCKETS - 1)))
    )
    return salted_facts.join(replicated_dim, [*keys, "_salt"], "left").drop("_salt")


def add_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    scratch_dir: str | None = None,
) -> DataFrame:
    """Add a 1-based row number per key, nulls last, without sorting a whole key in one task.

    Rows are range-partitioned, numbered within each partition, and offset by the key's row count
    in earlier partitions. The source partition id breaks ties, so even identical rows can be split
    up. The partitioned data is materialized because range boundaries are determined by sampling.
    """
    sort_cols = asc_nulls_last(*keys, *order, "_origin")
    repartitioned = df.withColumn("_origin", F.spark_partition_id()).repartitionByRange(
        *sort_cols
    )
    range_df = materialize(
        repartitioned.withColumn("_range", F.spark_partition_id()), scratch_dir
    )
    range_df = range_df.withColumn("_key", F.struct(*keys))
    cumulative_size = F.sum("_size").over(Window.partitionBy("_key").orderBy("_range"))
    offsets = (
        range_df.groupBy("_key", "_range")
        .agg(F.count("*").alias("_size"))
        .select("_key", "_range", (cumulative_size - F.col("_size")).alias("_shift"))
    )
    local_row_number = F.row_number().over(
        Window.partitionBy("_key", "_range").orderBy(*sort_cols)
    )
    return range_df.join(offsets, ["_key", "_range"]).select(
        *map(named, df.columns), (F.col("_shift") + local_row_number).alias(name)
    )


def add_previous_value(
    df: DataFrame, keys: Sequence[str], order: str, bucket: Column, name: str
) -> DataFrame:
    """Add the previous value (lag) of the ``order`` column, which must be unique within each key.

    ``bucket`` must be non-decreasing in ``order``. Each bucket is sorted independently, and only
    the last value of each bucket is shuffled by key alone. ``df`` is scanned twice.
    """
    bucketed = df.withColumns({"_key": F.struct(*keys), "_bucket": bucket})
    prev_bucket_last = F.lag("_last").over(
        Window.partitionBy("_key").orderBy("_bucket")
    )
    boundary_values = (
        bucketed.groupBy("_key", "_bucket")
        .agg(F.max(order).alias("_last"))
        .select("_key", "_bucket", prev_bucket_last.alias("_carried"))
    )
    lag_in_bucket = F.lag(order).over(
        Window.partitionBy("_key", "_bucket").orderBy(order)
    )
    return bucketed.join(boundary_values, ["_key", "_bucket"]).select(
        *df.columns, F.coalesce(lag_in_bucket, "_carried").alias(name)
    )


def repeat_rows(df: DataFrame, num_copies: Column, name: str) -> DataFrame:
    """Repeat each row ``num_copies`` times (at least once) and add a 0-based copy index.

    Copies are exploded in fixed-size blocks to avoid building one large array per row.
    """
    last_index = F.greatest(num_copies - 1, F.lit(0)).cast("long")
    block_start = F.col("_block")
    block_starts = F.sequence(F.lit(0), last_index, F.lit(_COPIES_PER_BLOCK))
    copy_indices = F.sequence(
        block_start, F.least(block_start + _COPIES_PER_BLOCK - 1, last_index)
    )
    blocks = df.withColumn("_block", F.explode(block_starts))
    return blocks.withColumn(name, F.explode(copy_indices)).drop("_block")


def repartition_across_cores(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition rows across all cores before work that is expensive for its input size.

    Adaptive query execution sizes partitions by bytes and would coalesce such work into few tasks.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "1"))
    return df.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), *keys
    )
