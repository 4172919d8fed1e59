"""Approximate distinct check counts per item, computed directly from raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from trayline.functions.text import split_item_name
from trayline.functions.times import month_start


def approx_item_reach(raw_lines: DataFrame, log2_entries: int = 14) -> DataFrame:
    """Count rows and estimate distinct checks per item name, by month and overall ("all").

    Theta sketches ignore duplicates, so no deduplication is needed, and the monthly sketches merge
    into the overall one without a second scan. Counts up to ``k = 2 ** log2_entries`` are exact;
    above that the relative standard error is ``1 / sqrt(k)``, 0.8% by default.
    """
    _, name = split_item_name(col("item_name"))
    monthly_sketches = (
        raw_lines.filter(
            "check_id IS NOT NULL AND item_name IS NOT NULL AND sale_date IS NOT NULL"
        )
        .groupBy(name.alias("item_name"), month_start(col("sale_date")).alias("month"))
        .agg(
            count("*").alias("raw_rows"),
            theta_sketch_agg("check_id", log2_entries).alias("checks"),
        )
    )
    periods = array(date_format("month", "yyyy-MM"), lit("all"))
    estimate = theta_sketch_estimate(theta_union_agg("checks", log2_entries))
    return (
        monthly_sketches.withColumn("sale_period", explode(periods))
        .groupBy("item_name", "sale_period")
        .agg(F.sum("raw_rows").alias("raw_rows"), estimate.alias("approx_checks"))
    )
