"""Data quality checks on the landing data and the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model import (
    CITY,
    CUSTOMER,
    NORMALIZED,
    PRODUCT,
    STAR,
    SUBCATEGORY,
    Dimension,
)
from tillhouse.operators.stacking import union_with_label
from tillhouse.plans.facts import read_all_versions
from tillhouse.quality import audits, duplicates, impact, landing, sketches
from tillhouse.queries.trial import read, read_landing, sandbox
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import (
    DIM_CUSTOMER,
    DIM_NAMES,
    DIM_PRODUCT,
    FACT_SALES,
    STAR_PRODUCT,
    STAR_SALES,
)
from tillhouse.threads import run_concurrently


def validate_landing(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine lines that a load would reject or drop, and return their validation errors."""
    warehouse = sandbox(spark, root)
    landing.quarantine_lines(warehouse, read_landing(spark, root))
    return warehouse.read(landing.QUARANTINED_LINES).select(
        "line_id", F.inline("problems")
    )


def profile_landing_columns(spark: SparkSession, root: str) -> DataFrame:
    """Profile nulls, blanks, padding, cardinality and lengths per landing column and delivery."""
    return landing.profile_columns(read_landing(spark, root))


def find_resent_lines(spark: SparkSession, root: str) -> DataFrame:
    """Find duplicate lines in the landing data."""
    return landing.find_duplicate_lines(read_landing(spark, root))


def find_source_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Find business keys with conflicting attribute values in the landing data."""
    return landing.find_key_conflicts(read_landing(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Summarize arrival lag by delivery and order month."""
    return landing.summarize_arrival_lags(read_landing(spark, root))


def calendar_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Return the date dimension with daily counts of landed lines ordered and shipped."""
    return landing.count_lines_per_day(read_landing(spark, root))


def approx_distinct_keys(spark: SparkSession, root: str) -> DataFrame:
    """Estimate distinct orders, customers and products, per delivery and cumulatively."""
    fields = ["order_id", "customer_id", "product_id"]
    return sketches.estimate_distinct(read_landing(spark, root), fields)


def approx_hot_keys(spark: SparkSession, root: str) -> DataFrame:
    """Estimate which customers, products, postal codes and orders are on at least 1% of lines."""
    fields = ["customer_id", "product_id", "postal_code", "order_id"]
    return sketches.estimate_hot_keys(read_landing(spark, root), fields)


def link_duplicate_customers(spark: SparkSession, root: str) -> DataFrame:
    """Cluster landed customer IDs that refer to the same customer."""
    return duplicates.cluster_duplicate_customers(read_landing(spark, root))


def account_for_landed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Summarize each delivery's lines and revenue by their outcome in the normalized fact load."""
    dimensions = read_all_versions(Warehouse(spark, root), NORMALIZED.fact)
    return impact.summarize_line_outcomes(
        read_landing(spark, root), NORMALIZED.fact, dimensions
    )


def unmatched_fact_lookups(spark: SparkSession, root: str) -> DataFrame:
    """Find the normalized fact's unmatched lookup values, with the lines and revenue affected."""
    dimensions = read_all_versions(Warehouse(spark, root), NORMALIZED.fact)
    unmatched = impact.find_unmatched_lookups(read_landing(spark, root), dimensions)
    return unmatched.select(
        "lookup", "missed_value", "postal_code", "line_count", "revenue"
    )


def fact_lookup_all_versions(spark: SparkSession, root: str) -> DataFrame:
    """Measure the fan-out and overstated revenue from joining to every dimension version."""
    dimensions = read_all_versions(Warehouse(spark, root), NORMALIZED.fact)
    return impact.measure_version_fan_out(
        read_landing(spark, root), NORMALIZED.fact, dimensions
    )


def reconcile_landing_to_facts(spark: SparkSession, root: str) -> DataFrame:
    """Report how a load would restate existing orders that have been redelivered."""
    return impact.find_restated_orders(
        read_landing(spark, root), *read(spark, root, FACT_SALES)
    )


def preview_customer_changes(spark: SparkSession, root: str) -> DataFrame:
    """Detect customers that are new, changed or absent in the landing data."""
    tables = read(spark, root, DIM_CUSTOMER, DIM_NAMES)
    return impact.detect_customer_changes(read_landing(spark, root), *tables)


def absent_products(spark: SparkSession, root: str) -> DataFrame:
    """Find current products that are missing from the source. Loads never expire these rows."""
    tables = read(spark, root, DIM_PRODUCT, FACT_SALES)
    return impact.find_absent_products(read_landing(spark, root), *tables)


def reconcile_star_to_normalized(spark: SparkSession, root: str) -> DataFrame:
    """Find mismatches between the star and normalized fact tables by order and product."""
    tables = read(spark, root, FACT_SALES, DIM_PRODUCT, STAR_SALES, STAR_PRODUCT)
    return audits.reconcile_models(*tables)


def audit_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Audit SCD2 history for gaps, overlaps, redundant versions and invalid current row counts."""
    warehouse = Warehouse(spark, root)

    def audit_dimension(dimension: Dimension) -> tuple[str, DataFrame]:
        table = dimension.table
        return table.name, audits.audit_history(warehouse.read(table), dimension)

    violations = run_concurrently(
        spark, audit_dimension, (CITY, SUBCATEGORY, PRODUCT, CUSTOMER)
    )
    return union_with_label("table_name", dict(violations))


def audit_fact_references(spark: SparkSession, root: str) -> DataFrame:
    """Audit both fact tables' foreign keys for orphans and references to expired versions."""
    warehouse, violations = Warehouse(spark, root), {}
    for fact in (NORMALIZED.fact, STAR.fact):
        facts = warehouse.read(fact.table)
        dimensions = read_all_versions(warehouse, fact)
        violations[fact.table.name] = audits.audit_foreign_keys(facts, dimensions)
    return union_with_label("table_name", violations)
