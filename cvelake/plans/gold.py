"""Access to one version of the star schema, with skew-safe joins between its tables."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame

from cvelake.functions.sql import columns
from cvelake.operators.numbering import get_max_ids
from cvelake.operators.parallel import side_by_side
from cvelake.operators.projection import with_columns
from cvelake.operators.skew import KeySkew, salted_join
from cvelake.operators.staging import stage_table
from cvelake.schemas import (
    BRIDGE,
    DIM_CVE,
    DIM_PRODUCTS,
    DIM_SOURCE,
    DIM_VENDOR,
    FACTS,
    TableSpec,
)


@dataclass(frozen=True)
class Gold:
    """The gold tables, loaded through the `read` function of a snapshot or warehouse. Each is opened once."""

    read: Callable[[TableSpec], DataFrame]

    def pinned(self) -> "Gold":
        """Pin all tables to their current version, so that later publishes don't affect them."""
        tables = {
            spec: self.read(spec)
            for spec in (DIM_CVE, DIM_SOURCE, DIM_VENDOR, DIM_PRODUCTS, FACTS, BRIDGE)
        }
        return Gold(tables.__getitem__)

    def skipping_years_before(self, year: int) -> "Gold":
        """Skip CVEs before `year` in tables that store `cve_year`. Only for reports that already exclude them.

        Spark pushes a predicate on the year down to Parquet, but not one on a timestamp without a time zone.
        """

        def read_pruned(spec: TableSpec) -> DataFrame:
            df = self.read(spec)
            return (
                df.filter(f"cve_year IS NULL OR cve_year >= {year}")
                if "cve_year" in df.columns
                else df
            )

        return Gold(read_pruned)

    def only(self, ids: DataFrame, bridge: DataFrame | None = None) -> "Gold":
        """Filter the CVE, fact and bridge tables to `ids` for computing measures. `description` is set to null.

        `ids` must come from `stage_distinct_ids`. Each of the three tables is scanned once, eagerly, and is only
        shuffled if there are many ids. Pass already staged `bridge` rows to skip the bridge scan.
        """

        def read_filtered(spec: TableSpec) -> DataFrame:
            if spec is BRIDGE and bridge is not None:
                return bridge
            df = (
                with_columns(self.read(spec), description="string(NULL)")
                if spec is DIM_CVE
                else self.read(spec)
            )
            return stage_table(
                salted_join(df, ids, "cve_id", df.columns[0], "left_semi")
            )

        specs = (DIM_CVE, FACTS, BRIDGE)
        tables = dict(
            zip(
                specs,
                side_by_side(
                    ids.sparkSession, *(partial(read_filtered, spec) for spec in specs)
                ),
            )
        )
        return Gold(lambda spec: tables[spec] if spec in tables else self.read(spec))

    @cached_property
    def cves(self) -> DataFrame:
        return self.read(DIM_CVE).selectExpr(
            *DIM_CVE.required, "year(published_date) AS cve_year"
        )

    @cached_property
    def sources(self) -> DataFrame:
        return self.read(DIM_SOURCE).selectExpr("source_id", "source_name")

    @cached_property
    def vendors(self) -> DataFrame:
        return self.read(DIM_VENDOR).selectExpr("vendor_id", "vendor_name")

    @cached_property
    def products(self) -> DataFrame:
        return self.read(DIM_PRODUCTS).selectExpr(
            "product_id", "vendor_id", "product_name"
        )

    @cached_property
    def facts(self) -> DataFrame:
        return self.read(FACTS)

    @cached_property
    def bridge(self) -> DataFrame:
        return self.read(BRIDGE).withColumnRenamed("created_at", "linked_at")

    @cached_property
    def highest_rating_ids(self) -> dict[str, int]:
        return get_max_ids(["source_id", "fact_id"], self.sources, self.facts)

    @cached_property
    def highest_link_ids(self) -> dict[str, int]:
        return get_max_ids(
            ["vendor_id", "product_id", "bridge_id"],
            self.vendors,
            self.products,
            self.bridge,
        )

    @cached_property
    def facts_by_cve(self) -> KeySkew:
        return KeySkew(self.facts, "cve_id", "fact_id")

    @cached_property
    def facts_by_source(self) -> KeySkew:
        return KeySkew(self.facts, "source_id", "fact_id")

    @cached_property
    def bridge_by_cve(self) -> KeySkew:
        return KeySkew(self.bridge, "cve_id", "bridge_id")

    @cached_property
    def bridge_by_product(self) -> KeySkew:
        return KeySkew(self.bridge, "product_id", "bridge_id")

    @cached_property
    def products_by_vendor(self) -> KeySkew:
        return KeySkew(self.products, "vendor_id", "product_id")

    @cached_property
    def catalog(self) -> DataFrame:
        """Products inner-joined to vendors, adding the vendor name."""
        return self.products_by_vendor.join(self.products, self.vendors)

    def facts_with(self, per_cve_df: DataFrame, how: str = "inner") -> DataFrame:
        return self.facts_by_cve.join(self.facts, per_cve_df, how)

    def bridge_with(self, per_cve_df: DataFrame, how: str = "inner") -> DataFrame:
        return self.bridge_by_cve.join(self.bridge, per_cve_df, how)

    def bridge_with_products(self, per_product_df: DataFrame) -> DataFrame:
        return self.bridge_by_product.join(self.bridge, per_product_df)

    def links(self, per_cve_df: DataFrame) -> DataFrame:
        """Join the bridge table to `per_cve_df` and the catalog."""
        return self.bridge_by_product.join(self.bridge_with(per_cve_df), self.catalog)

    def links_of_few(self, per_cve_df: DataFrame) -> DataFrame:
        """Like `links`, for a staged batch of CVEs. Detects hot keys in the matching rows instead of all of gold."""
        bridge_df = stage_table(self.bridge_with(per_cve_df))
        products_df = stage_table(
            salted_join(bridge_df, self.products, "product_id", "bridge_id")
        )
        return salted_join(products_df, self.vendors, "vendor_id", "bridge_id")

    def link_counts(self) -> DataFrame:
        """Count the bridge rows referencing existing CVEs as `links` per `product_id`, omitting products with none."""
        linked_df = self.bridge_with(self.cves.select("cve_id"), "left_semi")
        return linked_df.groupBy("product_id").agg(*columns(links="count(*)"))

    def products_with_link_counts(self, counts_df: DataFrame) -> DataFrame:
        """Left-join products to the output of `link_counts`. `links` is null for unlinked products."""
        return self.products.join(counts_df, "product_id", "left")

    def per_product(
        self, per_cve_df: DataFrame, measures: Mapping[str, str]
    ) -> DataFrame:
        """Aggregate links per product before joining the catalog, so heavily linked products don't skew that join."""
        aggregated_df = (
            self.bridge_with(per_cve_df).groupBy("product_id").agg(*columns(**measures))
        )
        return aggregated_df.join(self.catalog, "product_id")


def stage_distinct_ids(cves: DataFrame) -> DataFrame:
    """Stage the distinct `cve_id` values, so that a small id list gets an accurate size estimate."""
    return stage_table(cves.select("cve_id").distinct())
