"""Run each streaming job over the historical data in a folder and return the resulting table.

Rerunning with the same ``output`` processes only new data and any left by an interrupted run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trayline.sources.inputs import Inputs
from trayline.streaming import exports, lines, pairs, visits
