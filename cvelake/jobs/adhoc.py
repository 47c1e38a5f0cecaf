"""Run ad hoc SQL that references warehouse tables and views by name."""

import re

from pyspark.sql import DataFrame

from cvelake.jobs.publish import get_default_catalog
from cvelake.reports.scope import Scope
from cvelake.reports.views import GOLD_VIEWS, SILVER_VIEWS
from cvelake.schemas import ALL_TABLES, FACTS, SILVER
from cvelake.sources.warehouse import Warehouse

_TABLES = {spec.name: spec for spec in (*ALL_TABLES, FACTS)}


def run_statement(
    warehouse: Warehouse, statement: str, scope: Scope, live: bool = False
) -> DataFrame:
    """Run `statement`, registering only the relations it references as temp views.

    Dashboard views are read from their published tables. A view is computed from `scope` instead if it
    has never been published or if `live` is set.
    """
    catalog = get_default_catalog(warehouse)
    for name in set(re.findall(r"\w+", statement.lower())):
        if name in _TABLES:
            relation = warehouse.read(_TABLES[name])
        elif name in SILVER_VIEWS:
            relation = SILVER_VIEWS[name](warehouse.read(SILVER))
        elif name in GOLD_VIEWS:
            relation = (
                catalog.read(name)
                if catalog.has(name) and not live
                else GOLD_VIEWS[name](scope)
            )
        else:
            continue
        relation.createOrReplaceTempView(name)
    return warehouse.spark.sql(statement)
