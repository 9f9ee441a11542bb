"""Runnable jobs: each takes a Spark session and the folder holding the project tables and returns
its result as a DataFrame. Jobs that publish tables write them under the shared work folder."""

from __future__ import annotations

import datetime as dt
import zlib

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import (audit, classify, clean, families, in_force, lookups, name_matches, predict, recurring, reshape,
                                report, summary, timeline, trends, validity, versions)
from tidemark.plans import merge
from tidemark.plans.build import build_history as build_history_rows
from tidemark.plans.build import citation_table, derive_history
from tidemark.session import new_work_dir, work_root
from tidemark.sources.csv_exports import load_exports
from tidemark.sources.history_store import read_history, read_quarantine, write_history, write_quarantine
from tidemark.sources.tables import Tables, read_table, read_tables, require_export_columns

DEFAULT_PLAN = "REEF FISH RESOURCES OF THE SOUTHERN SHELF"


def _tables(spark: SparkSession, folder: str) -> Tables:
    return read_tables(spark, folder)


def _clean(t: Tables) -> DataFrame:
    return clean.clean_export(require_export_columns(t.reg_export), t.zone_fixes)


def current_history(spark: SparkSession, folder: str) -> DataFrame:
    """History of the latest version of every regulation: the merged history's rows.

    Equal, row for row, to merging every export file in turn; computed here as one plan.
    """
    t = _tables(spark, folder)
    current = versions.current_regulations(require_export_columns(t.reg_export))
    return derive_history(clean.clean_export(current, t.zone_fixes), t.mgmt_types, t.zone_names)


def publish_history(spark: SparkSession, folder: str, table: str | None = None) -> str:
    """Builds the full history and publishes it with its quarantine; returns the table's path.

    The new build replaces the one before at the same path. Without a path, each input folder has a
    table of its own under the work folder.
    """
    t = _tables(spark, folder)
    table = table or f"{work_root(spark)}/tidemark/history-{zlib.crc32(folder.rstrip('/').encode()):08x}"
    export = require_export_columns(t.reg_export)
    write_history(build_history_rows(export, t.zone_fixes, t.mgmt_types, t.zone_names), table, clean.validate_export(export))
    return table


# --- build and cleaning -------------------------------------------------------------------------

def build_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_history(spark, publish_history(spark, folder))


def load_csv_export(spark: SparkSession, csv_path: str, folder: str | None = None) -> DataFrame:
    """Loads CSV export files into the table reg_export of `folder`, or of a new work folder."""
    return load_exports(spark, csv_path, folder or new_work_dir(spark, "loaded"))


def clean_export(spark: SparkSession, folder: str) -> DataFrame:
    return _clean(_tables(spark, folder))


def validate_export(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    path = f"{new_work_dir(spark, 'quarantine')}/quarantine"
    write_quarantine(clean.validate_export(require_export_columns(t.reg_export)), path)
    return read_quarantine(spark, path)


def expand_sectors(spark: SparkSession, folder: str) -> DataFrame:
    return reshape.sector_expansion_table(_clean(_tables(spark, folder)))


def unpivot_species(spark: SparkSession, folder: str) -> DataFrame:
    return reshape.species_rows(_clean(_tables(spark, folder)))


def join_type_detail(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return lookups.type_detail_table(_clean(t), t.mgmt_types)


def resolve_zones(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return lookups.zone_name_table(_clean(t), t.zone_names)


def split_citation(spark: SparkSession, folder: str) -> DataFrame:
    return citation_table(_clean(_tables(spark, folder)))


def classify_rules(spark: SparkSession, folder: str) -> DataFrame:
    return classify.classification_table(_clean(_tables(spark, folder)))


def start_fields(spark: SparkSession, folder: str) -> DataFrame:
    return validity.start_table(_clean(_tables(spark, folder)))


def end_fields(spark: SparkSession, folder: str) -> DataFrame:
    return validity.end_table(_clean(_tables(spark, folder)))


# --- report -------------------------------------------------------------------------------------

def _history(spark: SparkSession, folder: str, history: str | None) -> DataFrame:
    """The published history at the path `history`, or else one built from the tables of `folder`."""
    return read_history(spark, history or publish_history(spark, folder))


def category_shares(spark: SparkSession, folder: str, history: str | None = None) -> DataFrame:
    return report.category_shares(_history(spark, folder, history))


def category_shares_for_plan(spark: SparkSession, folder: str, plan: str | None = DEFAULT_PLAN,
                             history: str | None = None) -> DataFrame:
    return report.category_shares(_history(spark, folder, history), plan, all_plans=False)


def pie_slices(spark: SparkSession, folder: str, history: str | None = None) -> DataFrame:
    return report.pie_slices(category_shares(spark, folder, history))


def plan_charts(spark: SparkSession, folder: str, history: str | None = None) -> DataFrame:
    return report.plan_charts(pie_slices(spark, folder, history))


# --- versions -----------------------------------------------------------------------------------

def _export(spark: SparkSession, folder: str) -> DataFrame:
    return require_export_columns(_tables(spark, folder).reg_export)


def current_regulations(spark: SparkSession, folder: str) -> DataFrame:
    return versions.current_regulations(_export(spark, folder))


def export_as_of(spark: SparkSession, folder: str, as_of: dt.datetime | str = versions.DEFAULT_AS_OF) -> DataFrame:
    return versions.export_as_of(_export(spark, folder), as_of)


def version_archive(spark: SparkSession, folder: str) -> DataFrame:
    return versions.version_archive(_export(spark, folder))


def version_counts(spark: SparkSession, folder: str) -> DataFrame:
    return versions.version_counts(_export(spark, folder))


def most_edited_regulations(spark: SparkSession, folder: str) -> DataFrame:
    return versions.most_edited_regulations(_export(spark, folder))


def duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    return versions.duplicate_rows(_export(spark, folder))


def export_batch_summary(spark: SparkSession, folder: str) -> DataFrame:
    return versions.export_batch_summary(_export(spark, folder))


def field_changes(spark: SparkSession, folder: str) -> DataFrame:
    work_root(spark)
    return versions.field_changes(_export(spark, folder))


def edit_sessions(spark: SparkSession, folder: str) -> DataFrame:
    work_root(spark)
    return versions.edit_sessions(_export(spark, folder))


def history_diff(spark: SparkSession, folder: str, as_of: dt.datetime | str = versions.DEFAULT_AS_OF) -> DataFrame:
    return versions.history_diff(_export(spark, folder), as_of)


def zone_fix_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return versions.zone_fix_audit(require_export_columns(t.reg_export), t.zone_fixes)


# --- audits -------------------------------------------------------------------------------------

def unknown_types(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return audit.unknown_types(_clean(t), t.mgmt_types)


def unknown_zones(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return audit.unknown_zones(_clean(t), t.zone_names)


def unknown_plans(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return audit.unknown_plans(_clean(t), t.fishery_plans)


def field_profile(spark: SparkSession, folder: str) -> DataFrame:
    return audit.field_profile(_export(spark, folder))


def bad_date_values(spark: SparkSession, folder: str) -> DataFrame:
    return audit.bad_date_values(_export(spark, folder))


def end_before_start(spark: SparkSession, folder: str) -> DataFrame:
    return audit.end_before_start(current_history(spark, folder))


def species_code_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return audit.species_code_conflicts(_clean(_tables(spark, folder)))


def category_type_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return audit.category_type_mismatch(_clean(t), t.mgmt_types)


def sector_token_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audit.sector_token_audit(_clean(_tables(spark, folder)))


def impossible_part_dates(spark: SparkSession, folder: str) -> DataFrame:
    return audit.impossible_part_dates(_clean(_tables(spark, folder)))


def approx_frequent_zones(spark: SparkSession, folder: str) -> DataFrame:
    return audit.approx_frequent_zones(_clean(_tables(spark, folder)))


# --- counts over the merged history -------------------------------------------------------------

def regulations_per_year(spark: SparkSession, folder: str) -> DataFrame:
    return summary.regulations_per_year(current_history(spark, folder))


def top_species_per_plan(spark: SparkSession, folder: str) -> DataFrame:
    return summary.top_species_per_plan(current_history(spark, folder))


def species_regulation_counts(spark: SparkSession, folder: str) -> DataFrame:
    return summary.species_regulation_counts(current_history(spark, folder))


def zone_regulation_counts(spark: SparkSession, folder: str) -> DataFrame:
    return summary.zone_regulation_counts(current_history(spark, folder))


def sector_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return summary.sector_pivot(current_history(spark, folder))


def category_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return summary.category_rollup(current_history(spark, folder))


def type_adjustment_counts(spark: SparkSession, folder: str) -> DataFrame:
    return summary.type_adjustment_counts(current_history(spark, folder))


def status_mix(spark: SparkSession, folder: str) -> DataFrame:
    return summary.status_mix(current_history(spark, folder))


def citation_volume_counts(spark: SparkSession, folder: str) -> DataFrame:
    return summary.citation_volume_counts(current_history(spark, folder))


def plan_date_range(spark: SparkSession, folder: str) -> DataFrame:
    return summary.plan_date_range(current_history(spark, folder))


def regulations_removed_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return summary.regulations_removed_by_year(current_history(spark, folder))


def weekday_rule_counts(spark: SparkSession, folder: str) -> DataFrame:
    return summary.weekday_rule_counts(current_history(spark, folder))


def cluster_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return summary.cluster_timeline(current_history(spark, folder))


def rule_duration_stats(spark: SparkSession, folder: str) -> DataFrame:
    return summary.rule_duration_stats(current_history(spark, folder))


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return summary.approx_duration_quantiles(current_history(spark, folder))


def approx_distinct_by_plan(spark: SparkSession, folder: str, history: str | None = None) -> DataFrame:
    return summary.approx_distinct_by_plan(_history(spark, folder, history))


# --- in force -----------------------------------------------------------------------------------

def rules_in_force_on_date(spark: SparkSession, folder: str, day: dt.date | str = in_force.DEFAULT_DAY) -> DataFrame:
    return in_force.rules_in_force_on_date(current_history(spark, folder), day)


def in_force_register(spark: SparkSession, folder: str, day: dt.date | str = in_force.DEFAULT_DAY) -> DataFrame:
    return in_force.in_force_register(current_history(spark, folder), day)


def in_force_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return in_force.in_force_by_year(current_history(spark, folder))


def daily_in_force_counts(spark: SparkSession, folder: str, first_day: dt.date | str = in_force.DEFAULT_FROM,
                          last_day: dt.date | str = in_force.DEFAULT_TO) -> DataFrame:
    work_root(spark)
    return in_force.daily_in_force_counts(current_history(spark, folder), first_day, last_day)


def overlapping_rule_counts(spark: SparkSession, folder: str) -> DataFrame:
    work_root(spark)
    return in_force.overlapping_rule_counts(current_history(spark, folder))


def rule_succession(spark: SparkSession, folder: str) -> DataFrame:
    return in_force.rule_succession(current_history(spark, folder))


def rule_families(spark: SparkSession, folder: str) -> DataFrame:
    work_root(spark)
    return families.rule_families(current_history(spark, folder))


# --- merged history -----------------------------------------------------------------------------

def merged_store(spark: SparkSession, folder: str, buckets: int | None = None) -> merge.MergedHistory:
    """Merges every export file of the folder into a new merged history and returns it; the
    bucket count follows the export's size unless given."""
    t = _tables(spark, folder)
    work_root(spark)
    buckets = buckets or merge.buckets_for(t.reg_export)
    store = merge.MergedHistory(new_work_dir(spark, "merged"), t.zone_fixes, t.mgmt_types, t.zone_names, buckets)
    merge.upsert_export(spark, store, require_export_columns(t.reg_export))
    return store


def upsert_history(spark: SparkSession, folder: str) -> DataFrame:
    return merge.history(spark, merged_store(spark, folder))


def refresh_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """The merged history after the later lookups of the folder, mgmt_types_new and zone_names_new,
    replaced those it was built with."""
    refreshed, _ = merge.refresh_lookups(spark, merged_store(spark, folder), read_table(spark, folder, "mgmt_types_new"),
                                         read_table(spark, folder, "zone_names_new"))
    return merge.history(spark, refreshed)


# --- recurring rules and categories -------------------------------------------------------------

def recurring_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    return recurring.recurring_occurrences(current_history(spark, folder))


def closed_days_per_year(spark: SparkSession, folder: str) -> DataFrame:
    return recurring.closed_days_per_year(current_history(spark, folder))


def predict_missing_category(spark: SparkSession, folder: str) -> DataFrame:
    return predict.predict_missing_category(current_history(spark, folder))


# --- timelines ----------------------------------------------------------------------------------

def governing_rule_timeline(spark: SparkSession, folder: str) -> DataFrame:
    work_root(spark)
    return timeline.governing_rule_timeline(current_history(spark, folder), timeline.last_day_of(_export(spark, folder)))


def closure_calendar(spark: SparkSession, folder: str) -> DataFrame:
    work_root(spark)
    return timeline.closure_calendar(current_history(spark, folder), timeline.last_day_of(_export(spark, folder)))


def redundant_rules(spark: SparkSession, folder: str) -> DataFrame:
    work_root(spark)
    return timeline.redundant_rules(current_history(spark, folder), timeline.last_day_of(_export(spark, folder)))


# --- trends and names ---------------------------------------------------------------------------

def share_change_points(spark: SparkSession, folder: str) -> DataFrame:
    return trends.share_change_points(current_history(spark, folder))


def rule_type_sequences(spark: SparkSession, folder: str) -> DataFrame:
    work_root(spark)
    return trends.rule_type_sequences(current_history(spark, folder))


def share_sketches(spark: SparkSession, folder: str, history: str | None = None) -> DataFrame:
    """Stores sketches of the published history and answers from them alone."""
    path = f"{new_work_dir(spark, 'sketches')}/sketches"
    trends.write_share_sketches(_history(spark, folder, history), path)
    return trends.recent_regulations(trends.read_share_sketches(spark, path))


def zone_name_matches(spark: SparkSession, folder: str) -> DataFrame:
    return name_matches.zone_name_matches(unknown_zones(spark, folder), _tables(spark, folder).zone_names)
