"""Streaming alerts for recent CVEs with a critical CVSS rating."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cvelake.defaults import utc_now
from cvelake.functions.sql import columns, literal
from cvelake.operators.keys import first_per_key, filter_new_rows
from cvelake.operators.staging import stage_table
from cvelake.plans.gold import Gold
from cvelake.schemas import CRITICAL_ALERTS
from cvelake.sources.warehouse import Warehouse
from cvelake.streaming.batches import follow

ALERT_WINDOW = timedelta(days=30)


def alert_vendors(
    facts: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    today: date | None = None,
) -> StreamingQuery:
    """Append a row to `critical_alerts` for each affected vendor when a recent CVE is first rated critical.

    `facts` must arrive in `fact_id` order. Each micro-batch rereads the gold tables and, unless `today`
    is given, the current date.
    """
    alerts_table = warehouse[CRITICAL_ALERTS]

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        gold = Gold(warehouse.stored)
        recent_cves = gold.cves.filter(
            f"published_date >= {literal((today or utc_now().date()) - ALERT_WINDOW)}"
        )
        new_critical_facts = filter_new_rows(
            first_per_key(batch_df, ["cve_id"], ["fact_id"]),
            alerts_table.read(),
            ["cve_id"],
        )
        alert_facts = stage_table(
            new_critical_facts.join(
                recent_cves.select("cve_id", "published_date"), "cve_id"
            )
        )
        by_vendor = gold.links_of_few(alert_facts).groupBy(
            *alert_facts.columns, "vendor_id", "vendor_name"
        )
        alerts_table.append(
            by_vendor.agg(*columns(affected_products="count(DISTINCT product_id)")), tag
        )

    critical_facts = facts.filter("cvss_severity = 'CRITICAL'").select(
        "cve_id", "fact_id", "cvss_score"
    )
    return follow(
        critical_facts, warehouse, "alerts", process_batch, every, in_order_of="fact_id"
    )
