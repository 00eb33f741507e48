"""Build and publish the purchase order report: four sheets and a short digest."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    count,
    date_add,
    element_at,
    format_string,
    lit,
    map_from_arrays,
    posexplode,
    when,
)

from larder.functions.calendar import DAYS_PER_WEEK
from larder.functions.numeric import round_half_even
from larder.operators.evaluation import summarise_evaluation
from larder.operators.series import get_latest_day
from larder.plans.purchase_plan import PurchasePlan
from larder.settings import Settings
from larder.sources.schemas import SKU_COL
from larder.sources.sinks import write_all, write_csv
from larder.sources.workspace import materialize

NOT_AVAILABLE = "N/A"


def build_run_summary(plan: PurchasePlan, generated_at: datetime | None) -> DataFrame:
    """Return a nine-row run summary with columns ``position``, ``field`` and ``value``."""
    horizon_days = plan.settings.horizon_days
    latest_day = get_latest_day(plan.models, "last_day")
    first_day, last_day = (
        date_add(latest_day, offset).cast("string") for offset in (1, horizon_days)
    )
    mape_pct = round_half_even(100 * col("overall_mape"), 2)
    # Summary sheet fields, in display order.
    fields = {
        "Report Generated": lit(generated_at and f"{generated_at:%Y-%m-%d %H:%M}"),
        "Forecast Period": concat(first_day, lit("  to  "), last_day),
        "Forecast Horizon": lit(f"{horizon_days} days"),
        "Total SKUs Modelled": col("skus"),
        "Seasonal Models": col("seasonal_skus"),
        "Mean-Fallback Models": col("fallback_skus"),
        "Overall MAPE (%)": when(
            mape_pct.isNotNull(), format_string("%.2f%%", mape_pct)
        ),
        "Safety Buffer Applied": lit(_format_buffer_label(plan.settings)),
        "Total Ingredients": plan.order.agg(count("*")).scalar(),
    }
    values = array(
        [
            coalesce(value.cast("string"), lit(NOT_AVAILABLE))
            for value in fields.values()
        ]
    )
    entries = posexplode(map_from_arrays(lit(list(fields)), values)).alias(
        "position", "field", "value"
    )
    return (
        summarise_evaluation(plan.evaluation)
        .select(entries)
        .withColumn("position", col("position") + 1)
    )


def build_report_sheets(plan: PurchasePlan, summary: DataFrame) -> dict[str, DataFrame]:
    """Return the four report sheets keyed by name, with the column headers that purchasing expects."""
    horizon_days = plan.settings.horizon_days
    buffer_label = _format_buffer_label(plan.settings)
    period = (
        "Next Week" if horizon_days == DAYS_PER_WEEK else f"Next {horizon_days} Days"
    )
    scores = plan.evaluation.select(SKU_COL, "mape_pct", "method")
    return {
        "Summary": summary.select("field", "value").toDF("Field", "Value"),
        "Purchase Order": plan.order.toDF(
            "#",
            "Ingredient",
            "Base Requirement (g)",
            f"Order Qty incl. {buffer_label} Buffer (g)",
            "Order Qty (kg)",
        ),
        "Forecast by SKU": plan.weekly.orderBy(SKU_COL).toDF(
            "Pizza SKU", f"Predicted Units ({period})"
        ),
        "Model Evaluation": scores.orderBy(SKU_COL).toDF(
            "Pizza SKU", "MAPE (%)", "Method"
        ),
    }


def digest(plan: PurchasePlan, summary: DataFrame, limit: int = 10) -> DataFrame:
    """Build the order digest: up to three ``summary`` fields, followed by the top ``limit`` ingredients."""
    # Summary fields included in the digest, mapped to their display labels.
    labels = {
        "Forecast Horizon": "Forecast horizon",
        "Overall MAPE (%)": "Overall MAPE",
        "Total Ingredients": "Total unique ingr.",
    }
    position = array_position(lit(list(labels)), col("field")).cast("int")
    summary_rows = summary.filter(
        (position > 0) & (col("value") != NOT_AVAILABLE)
    ).select(
        position,
        lit("summary"),
        element_at(lit(list(labels.values())), position),
        "value",
    )
    ingredient_rows = plan.order.filter(col("rank") <= limit).select(
        col("rank") + len(labels),
        lit("ingredient"),
        "ingredient",
        format_string("%.3f kg", "with_buffer_kg"),
    )
    return summary_rows.union(ingredient_rows).toDF(
        "position", "section", "label", "value"
    )


class Report(NamedTuple):
    """The summary and digest tables of a published report."""

    summary: DataFrame
    digest: DataFrame


def publish_report(
    plan: PurchasePlan,
    folder: str,
    generated_at: datetime | None,
    show: Callable[[str], None] = print,
) -> Report:
    """Write each sheet and the ``Digest`` as CSV, overwriting existing output, and pass the digest text to ``show``."""
    summary = materialize(build_run_summary(plan, generated_at))
    digest_table = digest(plan, summary).toArrow().sort_by("position")
    report = Report(
        summary, summary.sparkSession.createDataFrame(digest_table).coalesce(1)
    )
    write_all(
        {**build_report_sheets(plan, summary), "Digest": report.digest},
        folder,
        write_csv,
    )
    show(
        "\n".join(f"{row['label']}: {row['value']}" for row in digest_table.to_pylist())
    )
    return report


def _format_buffer_label(settings: Settings) -> str:
    return f"{settings.safety_buffer * 100:g}%"
