"""The Bronze -> Silver -> Error -> Gold jobs, as one Spark application.

A rerun replaces its tables safely (see :mod:`lakecheck.sources.runs`,
whose ``stored_table`` gives the current one): a stage that fails leaves the earlier
one whole.

Stages run in order; an exception in a stage stops the run before any later
table is written.  Each stage writes its table once and counts its rows with
an ``Observation`` during that write, so a run costs one write action per
table and collects no data rows to the driver.  Later stages read the stored
table of the stage before, which lets the scan prune to the columns needed
(Gold reads two columns of Silver; the Error stage reads only Silver's key).
"""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from lakecheck.operators.curate import group_avg
from lakecheck.operators.validate import basic_silver, quarantine_by_key, strict_silver
from lakecheck.sources.extracts import read_extracts_as_text
from lakecheck.sources.runs import replace_table, stored_table

log = logging.getLogger("lakecheck")


@dataclass
class RunResult:
    """Table locations and row counts of one run."""

    paths: dict[str, str] = field(default_factory=dict)
    counts: dict[str, int] = field(default_factory=dict)


def table_locations(root: str, stages: tuple[str, ...] = ("bronze", "silver", "error", "gold")) -> dict[str, str]:
    return {s: os.path.join(root, s) for s in stages}


def replace_silver(spark: SparkSession, rows: DataFrame, silver_path: str, fmt: str = "parquet") -> int:
    """Replace Silver by the strict-valid rows of a delivery; a failed run leaves the previous Silver readable."""
    return replace_table(strict_silver(rows), silver_path, fmt, label="silver")


def ingest(spark: SparkSession, raw_path: str, bronze_path: str, fmt: str = "parquet") -> int:
    """Land headed CSV extracts as Bronze, unfiltered, replacing earlier Bronze."""
    raw = read_extracts_as_text(spark, raw_path)
    return replace_table(raw, bronze_path, fmt, label="bronze")


def validate_strict(spark: SparkSession, bronze_path: str, silver_path: str, error_path: str, fmt: str = "parquet") -> tuple[int, int]:
    """Write strict Silver, then the key-based Error table from Bronze and the stored Silver keys."""
    bronze = stored_table(spark, bronze_path, fmt)
    silver_rows = replace_table(strict_silver(bronze), silver_path, fmt, label="silver")
    silver = stored_table(spark, silver_path, fmt)
    error_rows = replace_table(quarantine_by_key(bronze, silver), error_path, fmt, label="error")
    return silver_rows, error_rows


def validate_basic(spark: SparkSession, bronze_path: str, silver_path: str, fmt: str = "parquet") -> int:
    """Write basic Silver; rejected rows are discarded."""
    return replace_table(basic_silver(stored_table(spark, bronze_path, fmt)), silver_path, fmt, label="silver")


def curate(spark: SparkSession, silver_path: str, gold_path: str, fmt: str = "parquet") -> int:
    """Gold: mean salary per department over the stored Silver."""
    silver = stored_table(spark, silver_path, fmt)
    return replace_table(group_avg(silver, "department"), gold_path, fmt, label="gold")


def run_strict_from_bronze(spark: SparkSession, bronze: DataFrame, root: str, fmt: str = "parquet") -> RunResult:
    """Strict run whose Bronze is an existing DataFrame (already-landed rows)."""
    paths = table_locations(root)
    res = RunResult(paths=paths)
    res.counts["bronze"] = replace_table(bronze, paths["bronze"], fmt, label="bronze")
    res.counts["silver"], res.counts["error"] = validate_strict(spark, paths["bronze"], paths["silver"], paths["error"], fmt)
    res.counts["gold"] = curate(spark, paths["silver"], paths["gold"], fmt)
    _warn_on_losses(res)
    return res


def run_staged_strict(spark: SparkSession, raw_path: str, root: str, fmt: str = "parquet") -> RunResult:
    """Ingest CSV extracts, validate with the strict rules and key quarantine, curate Gold."""
    paths = table_locations(root)
    res = RunResult(paths=paths)
    res.counts["bronze"] = ingest(spark, raw_path, paths["bronze"], fmt)
    res.counts["silver"], res.counts["error"] = validate_strict(spark, paths["bronze"], paths["silver"], paths["error"], fmt)
    res.counts["gold"] = curate(spark, paths["silver"], paths["gold"], fmt)
    _warn_on_losses(res)
    return res


def run_single_script(spark: SparkSession, raw_path: str, root: str, fmt: str = "parquet") -> RunResult:
    """Ingest CSV extracts, keep basic-valid rows, average salary by department."""
    paths = table_locations(root, ("bronze", "silver", "gold"))
    res = RunResult(paths=paths)
    res.counts["bronze"] = ingest(spark, raw_path, paths["bronze"], fmt)
    res.counts["silver"] = validate_basic(spark, paths["bronze"], paths["silver"], fmt)
    res.counts["gold"] = curate(spark, paths["silver"], paths["gold"], fmt)
    return res


def _warn_on_losses(res: RunResult) -> None:
    lost = res.counts["bronze"] - res.counts["silver"] - res.counts["error"]
    if lost > 0:
        log.warning("key quarantine lost %d invalid rows (in neither Silver nor Error)", lost)
