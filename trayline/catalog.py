"""Registry of all queries in the package, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from trayline.plans.baskets import queries as baskets
from trayline.plans.cleaning import queries as cleaning
from trayline.plans.flat import queries as flat
from trayline.plans.ingest import queries as ingest
from trayline.plans.menu import queries as menu
from trayline.plans.models import queries as models
from trayline.plans.nutrition import queries as nutrition
from trayline.plans.sites import queries as sites
from trayline.plans.star import queries as star
from trayline.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (
        ingest,
        cleaning,
        star,
        flat,
        baskets,
        nutrition,
        sites,
        menu,
        models,
        streaming,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member) and member.__module__ == module.__name__
    if not name.startswith("_")
}
