"""Jobs that load and clean the raw inputs. Each job overwrites its previous output."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if

from larder.operators import cleaning, quality
from larder.operators.series import build_daily_series, add_calendar_features
from larder.sources.sheets import (
    SheetLayout,
    extract_quarantined_records,
    find_rejected_sheets,
    extract_valid_records,
)
from larder.sources.sinks import write_all, write_table

log = logging.getLogger(__name__)


class CleaningResult(NamedTuple):
    """A cleaned output table and its data quality counts."""

    rows: DataFrame
    counts: dict[str, int]


def log_sales_quality_counts(counts: Mapping[str, int]) -> None:
    """Log the counts from ``compute_sales_quality_counts``, as a warning if any rows were dropped or repaired."""
    issue_count = (
        counts["raw_rows"]
        - counts["clean_rows"]
        + counts["missing_id"]
        + counts["price_mismatch"]
    )
    log.log(
        logging.WARNING if issue_count else logging.INFO,
        "Kept %(clean_rows)d of %(raw_rows)d order lines: dropped %(bad_dates)d for their date and "
        "%(bad_quantity)d for their quantity, filled %(missing_id)d ids, repaired %(price_mismatch)d totals",
        counts,
    )


def write_clean_sales(raw_sales: DataFrame, folder: str) -> CleaningResult:
    """Write ``clean_sales``, collecting data quality counts in the same pass."""
    observation = Observation()
    assessed = cleaning.assess_sales(raw_sales).observe(
        observation, *quality.build_sales_quality_aggregates()
    )
    cleaned = write_table(
        cleaning.select_valid_sales(assessed, raw_sales.columns),
        f"{folder}/clean_sales",
    )
    log_sales_quality_counts(observation.get)
    return CleaningResult(cleaned, observation.get)


def write_clean_recipes(raw_recipes: DataFrame, folder: str) -> CleaningResult:
    """Write ``clean_recipes``, counting zero-filled gram values and dropped rows in the same pass."""
    observation = Observation()
    assessed = cleaning.assess_recipes(raw_recipes).observe(
        observation,
        count_if("missing_grams").alias("missing_grams"),
        count_if(~col("is_complete")).alias("dropped_rows"),
    )
    cleaned = write_table(
        cleaning.select_valid_recipes(assessed), f"{folder}/clean_recipes"
    )
    log.log(
        logging.WARNING if any(observation.get.values()) else logging.INFO,
        "Set %(missing_grams)d gram values to 0 and dropped %(dropped_rows)d recipe rows",
        observation.get,
    )
    return CleaningResult(cleaned, observation.get)


def write_cleaning_audit(raw_sales: DataFrame, folder: str) -> DataFrame:
    """Write data quality issues to ``cleaning_audit`` and rejected rows to ``quarantine``; return the audit."""
    flagged = write_table(
        cleaning.get_flagged_sales(raw_sales), f"{folder}/flagged_lines"
    )
    tables = {
        "cleaning_audit": quality.build_cleaning_audit(flagged),
        "quarantine": cleaning.get_rejected_sales(flagged),
    }
    return write_all(tables, folder)["cleaning_audit"]


def write_daily_series(sales: DataFrame, folder: str) -> DataFrame:
    """Aggregate the cleaned sales and write them to ``daily_sku_series`` with calendar features."""
    return write_table(
        add_calendar_features(build_daily_series(sales)), f"{folder}/daily_sku_series"
    )


def load_sheets(sheets: DataFrame, layout: SheetLayout, folder: str) -> DataFrame:
    """Write valid records to ``rows`` and return them. Invalid input goes to ``quarantine`` and ``rejected_sheets``."""
    tables = {
        "rows": extract_valid_records(sheets, layout),
        "quarantine": extract_quarantined_records(sheets, layout),
        "rejected_sheets": find_rejected_sheets(sheets, layout),
    }
    return write_all(tables, folder)["rows"]
