"""Parse sale times from POS terminals that use different time formats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from trayline.functions.times import detect_time_format
from trayline.plans.cleaning.lines import parse_sale_timestamp


def standardize_sale_times(
    raw: DataFrame, formats: Sequence[str] = ("24h", "12h")
) -> DataFrame:
    """Return each raw row's ``till_time``, detected ``time_format`` and parsed ``sold_at``.

    Previews how a load would parse the times with the same ``formats``. Each value is parsed
    independently and without trimming; "missing" or "unreadable" values give a null ``sold_at``.
    """
    sale_time = col("sale_time_exact")
    return raw.select(
        "src_row",
        sale_time.alias("till_time"),
        detect_time_format(sale_time, formats).alias("time_format"),
        parse_sale_timestamp(formats).alias("sold_at"),
    )
