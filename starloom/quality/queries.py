"""Entry points that run data quality checks and profiles on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.frames import union_all
from starloom.operators.parallel import map_together
from starloom.plans.marts import get_mart_builders
from starloom.quality import constraints, deliveries, members, profiling, reconciliation
from starloom.sources.tables import STORED_NAMES, read_raw, read_star, read_table


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which CSV files would be rejected, with the first bad record and the reason."""
    return deliveries.audit_deliveries(read_table(spark, data_dir, "csv_files"))


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the star schema's keys, and whether the staged and raw ids qualify as primary keys."""
    keys = [(STORED_NAMES[table], column) for table, column in constraints.STAR_KEYS]
    keys += [("staged_fact", "sale_id"), ("raw_pet_sales", "id")]
    return constraints.key_report(
        {(table, column): read_table(spark, data_dir, table) for table, column in keys}
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys in the stored and staged fact tables."""
    star = read_star(spark, data_dir)
    return union_all(
        constraints.foreign_key_report(read_table(spark, data_dir, table), star, table)
        for table in ("star_fact", "staged_fact")
    )


def check_expected_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each file's loaded row count with the expected count in the manifest."""
    manifest = read_table(spark, data_dir, "load_manifest")
    return deliveries.row_count_report(read_raw(spark, data_dir), manifest)


def check_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw strings that exceed their column's declared length."""
    return constraints.length_report(read_raw(spark, data_dir))


def check_value_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows with implausible ages, ratings, amounts or dates."""
    return constraints.value_report(read_raw(spark, data_dir))


def check_mart_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls that would violate NOT NULL constraints on mart columns."""
    builders = get_mart_builders(read_star(spark, data_dir), ranked=False)
    marts = map_together(spark, lambda mart: builders[mart](), builders)
    return constraints.null_report({mart.table: df for mart, df in marts.items()})


def reconcile_mart_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fact table sales that each mart omits, by month."""
    return reconciliation.mart_omission_report(read_star(spark, data_dir))


def repeated_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored sales that are identical except for sale_id, and their excess revenue."""
    return reconciliation.find_duplicate_sales(read_star(spark, data_dir).fact)


def members_without_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dimension members that no sale references and that therefore appear in no mart."""
    return constraints.find_unused_members(read_star(spark, data_dir))


def profile_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts for candidate business keys."""
    return profiling.compute_exact_cardinalities(read_raw(spark, data_dir))


def approx_cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts for candidate business keys without shuffling rows."""
    return profiling.estimate_cardinalities(read_raw(spark, data_dir))


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source column for missing values, padding, cardinality and skew."""
    return profiling.profile_columns(read_raw(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys in the fact table without counting every member."""
    return profiling.find_frequent_members(read_star(spark, data_dir).fact)


def source_id_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the source customer, seller and product ids could serve as keys."""
    return members.source_id_report(read_raw(spark, data_dir))


def natural_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find different attribute tuples that the natural key merges into one member."""
    return members.find_key_collisions(read_raw(spark, data_dir))


def member_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much spelling variants inflate each dimension."""
    return members.spelling_variant_report(read_raw(spark, data_dir))


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files and duplicate rows within a file, which would inflate the fact table."""
    return deliveries.duplicate_file_report(read_raw(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the delay from sale to load, showing how late-arriving rows affect monthly totals."""
    return deliveries.arrival_delay_report(read_raw(spark, data_dir))
