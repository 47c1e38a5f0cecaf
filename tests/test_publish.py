"""Tests for publishing all views together from shared intermediate results."""

from datetime import date
from functools import partial

from cvelake import schemas
from cvelake.jobs.gold import add_to_gold
from cvelake.jobs.publish import get_default_catalog, publish_catalog
from cvelake.operators.parallel import side_by_side
from cvelake.plans.gold import Gold
from cvelake.reports.scope import Scope
from cvelake.reports.views import GOLD_VIEWS
from cvelake.sources.catalog import Catalog
from cvelake.sources.snapshot import Snapshot
from tests.compare import assert_same_table
from tests.odd_tables import PRIMARY_SOURCE
from tests.tables import make_silver_row, create_df, make_rating

TODAY = date(2025, 10, 17)


def test_publish_limits_scans_of_fact_and_bridge_tables(spark, warehouse, written_from):
    add_to_gold(
        warehouse,
        create_df(
            spark,
            schemas.SILVER,
            [
                make_silver_row(
                    "a", ("Acme", "Hub"), ratings=[make_rating(PRIMARY_SOURCE)]
                )
            ],
        ),
    )
    publish_catalog(get_default_catalog(warehouse), Gold(warehouse.stored), TODAY)
    # Expected writes: the three fact tables, the all-sources summary, and the filtered ratings used by the other views.
    assert written_from(schemas.FAMILY_FACTS["v3"]) <= 5
    # Expected writes: the bridge table, three per-product aggregates, and the four views that need individual links.
    assert written_from(schemas.BRIDGE) <= 8


def test_published_views_match_standalone_reports_with_null_and_duplicate_keys(
    spark, odd_snapshot, tmp_path, no_broadcast
):
    def read_with_bad_keys(spec):
        df = Snapshot(spark, odd_snapshot).read(spec)
        sample_df = df.filter(f"pmod(hash({df.columns[0]}), 5) = 0")
        null_key_df = sample_df.selectExpr(
            *(f"NULL AS {name}" if name in spec.key else name for name in df.columns)
        )
        return spec.conform(df.union(sample_df).union(null_key_df))

    catalog = Catalog(spark, str(tmp_path))
    scope = Scope(Gold(read_with_bad_keys), TODAY)
    publish_catalog(catalog, Gold(read_with_bad_keys), TODAY)

    def assert_view_matches_report(name):
        assert_same_table(
            catalog.read(name).toArrow(), GOLD_VIEWS[name](scope).toArrow()
        )

    side_by_side(
        spark, *(partial(assert_view_matches_report, name) for name in GOLD_VIEWS)
    )
