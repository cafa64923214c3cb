"""Removing the lines that many different sites share, with built-in functions only."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joulecast.functions.arrays import let
from joulecast.llm.documents import document_key, join_document_results
from joulecast.llm.tasks import materialize_step
from joulecast.operators.rows import evaluate_once, named
from joulecast.session import scratch_folder

_TRIM_CHARS = " \t\r"
# A sketch is trusted only if it is this many standard errors away from the threshold.
_HLL_MARGIN_STD_ERRORS = 6


def explode_site_lines(
    docs: DataFrame, id_column: str, text: str, site: str
) -> DataFrame:
    """(``doc``, ``site``, ``line_no``, ``line_hash``) for each line that is not blank."""
    site_hash = F.when(named(site).isNotNull(), F.xxhash64(named(site)))
    rows = docs.select(named(id_column), named(text), site_hash).toDF(
        "id", "text", "site"
    )
    lines = evaluate_once(rows, doc=document_key("id", "text")).select(
        "doc", "site", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    line = F.btrim("line", F.lit(_TRIM_CHARS))
    return (
        lines.filter(line != "").withColumn("line_hash", F.xxhash64(line)).drop("line")
    )


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int, scratch: str
) -> DataFrame:
    """The ``line_hash`` and ``first_id`` of the lines on at least ``min_sites`` sites.

    Each task sends one HyperLogLog sketch per line, however hot the line or the site is. Only the
    lines whose merged sketch is too close to the threshold to decide have their sites counted.
    """
    margin = math.ceil(
        min_sites * _HLL_MARGIN_STD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    )
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits))
    sketched = lines.groupBy("line_hash").agg(
        estimate.alias("n_sites"), F.min("doc.id").alias("first_id")
    )
    n_sites = F.col("n_sites")
    likely = materialize_step(sketched.filter(n_sites >= min_sites - margin), scratch)
    is_certain = n_sites >= min_sites + margin
    counted = (
        lines.join(likely.filter(~is_certain), "line_hash", "semi")
        .groupBy("line_hash")
        .agg(
            F.count_distinct("site").alias("n_sites"), F.min("doc.id").alias("first_id")
        )
    )
    return (
        likely.filter(is_certain)
        .union(counted.filter(n_sites >= min_sites))
        .drop("n_sites")
    )


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 10,
    keep_first: bool = False,
    id_column: str = "doc_id",
    text: str = "text",
    site: str = "source",
    sketch_bits: int = 12,
) -> DataFrame:
    """Remove from ``text`` the lines that occur on at least ``min_sites`` different sites.

    Lines end at a line feed and are compared by a 64-bit hash, without the spaces, tabs and
    carriage returns around them. Blank lines always stay. With ``keep_first`` the document with
    the smallest id keeps such a line, so that a widely copied article survives once. The result
    has every row and adds ``n_lines``, as before the removal, and ``n_lines_removed``.

    A null text stays null and has no lines; an empty text is one blank line. A null site counts
    as no site, but its documents are cleaned, and so are those without an id. Repeated rows add
    no site and get the same result. Work is linear in a text's length, and an empty table stays
    empty.
    """
    if min_sites < 1:
        raise ValueError("min_sites must be positive.")
    with scratch_folder(docs.sparkSession) as scratch:
        lines = materialize_step(
            explode_site_lines(docs, id_column, text, site), scratch
        )
        common = materialize_step(
            find_boilerplate_lines(lines, min_sites, sketch_bits, scratch), scratch
        )
        # Both sides are stored tables, so adaptive execution can split a hot line's rows.
        removed = lines.join(common, "line_hash")
        if keep_first:
            removed = removed.filter(
                F.coalesce(F.col("doc.id") != F.col("first_id"), F.lit(True))
            )
        findings = materialize_step(
            removed.groupBy("doc").agg(F.collect_set("line_no").alias("found"))
        )

    def results(found: Column) -> Column:
        def cleaned(lines: Column) -> Column:
            staying = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), found)
            rest = F.array_join(
                F.transform(staying, lambda number: lines[number]), "\n"
            )
            return F.struct(
                F.coalesce(rest, named(text)).alias(text),
                F.coalesce(F.array_size(lines), F.lit(0)).cast("long").alias("n_lines"),
                F.coalesce(F.array_size(found), F.lit(0))
                .cast("long")
                .alias("n_lines_removed"),
            )

        return let(F.split(named(text), "\n"), cleaned)

    return join_document_results(docs, document_key(id_column, text), findings, results)
