"""Streaming aggregations over cleaned CVEs. Each CVE is expected exactly once, in any order."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cvelake.functions.sql import columns, alias_expressions
from cvelake.operators.keys import filter_new_rows
from cvelake.operators.numbering import assign_surrogate_keys, get_max_ids
from cvelake.operators.staging import stage
from cvelake.plans.entries import product_entries, valid_scores
from cvelake.plans.totals import ENTRY_AGGREGATES, ROLLUP_AGGREGATES
from cvelake.schemas import PUBLICATION_TRENDS, SEEN_PRODUCTS, VENDOR_TOTALS
from cvelake.sources.warehouse import Warehouse
from cvelake.streaming.batches import follow, state_partitions

GRAINS = ("week", "month")
STATE_PARTITIONS = 4


def track_publications(
    cves: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain weekly and monthly CVE counts in `publication_trends`.

    The state has one row per week and per month, so it stays small without a watermark.
    """
    stack_args = ", ".join(
        f"'{grain}', trunc(date(published_date), '{grain}')" for grain in GRAINS
    )
    with_severities = cves.filter("published_date IS NOT NULL").selectExpr(
        "published_date",
        "remotely_exploit",
        f"array_compact({valid_scores('severity')}.severity) AS severities",
    )
    with_periods = with_severities.selectExpr(
        "*", f"stack({len(GRAINS)}, {stack_args}) AS (grain, period_start)"
    )
    counts = with_periods.groupBy("grain", "period_start").agg(
        *columns(
            total_cves="count(*)",
            remote_cves="count_if(remotely_exploit)",
            critical_cves="count_if(array_contains(severities, 'CRITICAL'))",
            high_cves="count_if(array_contains(severities, 'HIGH') AND NOT array_contains(severities, 'CRITICAL'))",
        )
    )

    def process_batch(updated_counts: DataFrame, tag: str) -> None:
        # Spark only commits the new state when the batch is consumed, so a replayed batch must be read too.
        warehouse[PUBLICATION_TRENDS].revise(updated_counts, tag=tag).publish()

    with state_partitions(cves.sparkSession, STATE_PARTITIONS):
        return follow(
            counts,
            warehouse,
            "publications",
            process_batch,
            every,
            output_mode="update",
        )


def grow_vendor_totals(
    cves: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Incrementally update `vendor_totals`, with stable surrogate keys and the same totals as a full rebuild.

    `seen_products` tracks the vendor-product pairs already counted, which avoids collecting a vendor's
    products into a single set.
    """
    seen_products_table = warehouse[SEEN_PRODUCTS]
    vendors_table = warehouse[VENDOR_TOTALS]
    pair_keys = list(SEEN_PRODUCTS.types)
    agg_exprs = dict(total_products="sum(total_products)") | ROLLUP_AGGREGATES

    def process_batch(entries: DataFrame, tag: str) -> None:
        pair_totals = stage(
            entries.groupBy(*pair_keys).agg(*columns(**ENTRY_AGGREGATES))
        )
        new_pairs = seen_products_table.append(
            filter_new_rows(pair_totals, seen_products_table.read(), pair_keys), tag
        ).rows
        existing = vendors_table.lookup(pair_totals, "vendor_id", *agg_exprs)
        partial_totals = existing.unionByName(
            pair_totals, allowMissingColumns=True
        ).unionByName(
            new_pairs.selectExpr("vendor_key", *alias_expressions(total_products="1")),
            allowMissingColumns=True,
        )
        vendor_totals = partial_totals.groupBy("vendor_key").agg(*columns(**agg_exprs))
        max_id = get_max_ids(["vendor_id"], vendors_table.read())["vendor_id"]
        vendors_table.upsert(
            assign_surrogate_keys(
                vendor_totals,
                "vendor_key",
                "vendor_id",
                ["vendor_key"],
                existing,
                max_id,
            ),
            tag,
        )

    return follow(
        product_entries(cves).select(*pair_keys, "published_date"),
        warehouse,
        "vendors",
        process_batch,
        every,
    )
