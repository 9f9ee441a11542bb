"""What large tables exchange between tasks: keys instead of long texts, and nothing twice."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.rows import export_rows
from tidemark.operators import predict, recurring, timeline, versions

LONG = "A LONG NAME " * 400
GROUP = "fmp string, sector_use string, spp_type string, spp_name string"


def exchanged_bytes(df) -> int:
    """Bytes that a query passes through its exchanges, before compression."""
    df.collect()
    nodes, total = [df._jdf.queryExecution().executedPlan()], 0
    while nodes:
        node = nodes.pop()
        if "Adaptive" in node.nodeName():
            nodes.append(node.finalPhysicalPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        else:
            if node.nodeName() == "Exchange":
                total += node.metrics().apply("dataSize").value()
            nodes += [node.children().apply(i) for i in range(node.children().size())]
    return total


def reads(spark, history):
    """`history`, counting in an accumulator how often its rows are worked out."""
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    return history.mapInArrow(count, history.schema), seen


def test_landings_are_exchanged_without_the_names_of_their_group(spark):
    first = dt.date(2020, 1, 1)
    landings = spark.range(2000).select(
        F.lit(LONG).alias("fmp"), F.lit("R").alias("sector_use"), F.lit(None).cast("string").alias("spp_type"), F.lit("S").alias("spp_name"),
        F.date_add(F.lit(first), (F.col("id") % 300).cast("int")).alias("day"), F.lit(1.0).alias("catch"))
    calendar = spark.createDataFrame([(LONG, "R", None, "S", first, dt.date(2020, 1, 2), "CLOSE"), (LONG, "R", None, "S", dt.date(2020, 1, 3), dt.date(2024, 12, 31), "OPEN")],
                                     f"{GROUP}, period_start date, period_end date, status string")
    found = timeline.landings_in_closures(landings, calendar)
    assert exchanged_bytes(found) < 300 * len(LONG)
    assert [tuple(r) for r in found.collect()] == [(LONG, "R", 2020, 2000, 14, 14.0)]


def test_catch_is_exchanged_without_the_names_of_its_group(spark):
    first, group = dt.date(2020, 1, 1), f"{GROUP}, zone_use string, management_type_use string, value_type string, value_rate string"
    names = (LONG, "R", None, "S", None, "QUOTA", None, None)
    landings = spark.createDataFrame([(*names, first + dt.timedelta(days=i), 1.0) for i in range(300)], f"{group}, day date, catch double")
    limits = spark.createDataFrame([(*names, first, dt.date(2020, 12, 31), 200.0)], f"{group}, period_start date, period_end date, limit double")
    found = timeline.catch_against_limits(landings, limits)
    assert exchanged_bytes(found) < 100 * len(LONG)
    assert [tuple(r) for r in found.collect()] == [(*names, 2020, 300, 300.0, first + dt.timedelta(days=199), 100.0)]


def test_repeated_rows_are_found_without_exchanging_whole_rows(spark):
    rows = [dict(regulation_id=i % 150, notes=LONG if i % 2 else None, action=None if i % 2 else LONG) for i in range(200)]
    export = export_rows(spark, rows)
    assert exchanged_bytes(versions.duplicate_rows(export)) < 50 * len(LONG)
    assert sorted((r.regulation_id, r.copies) for r in versions.duplicate_rows(export).collect()) == [(i, 2) for i in range(50)]


def test_export_summary_counts_repeats_without_exchanging_whole_rows(spark):
    # the first two differ only in which of two columns holds the text
    export = export_rows(spark, [dict(regulation_id=1, notes=LONG), dict(regulation_id=1, action=LONG)] + [dict(regulation_id=i, notes=LONG) for i in range(1, 90)])
    summary = versions.export_batch_summary(export)
    assert exchanged_bytes(summary) < 50 * len(LONG)
    assert [(r.rows, r.repeated_rows, r.distinct_ids) for r in summary.collect()] == [(91, 1, 89)]


def recurring_history(spark):
    names = {"fmp": "P", "sector_use": "R", "spp_name": "S", "management_type_use": "CLOSURE", "value": "CLOSE"}
    rule = dict(regulation_id=1, status_type="RECURRING", management_status="SEASONAL", start_date=dt.date(2020, 1, 1), start_month=3, start_day=1,
                end_month=3, end_day=10, exported_at=dt.datetime(2021, 6, 1), **names)
    other = dict(regulation_id=2, status_type="ONCE", start_date=dt.date(2018, 5, 1), exported_at=dt.datetime(2022, 6, 1), management_type_use="QUOTA")
    schema = ("regulation_id long, fmp string, sector_use string, spp_name string, management_type_use string, value string, status_type string, "
              "management_status string, start_date date, end_date date, start_month int, start_day int, start_time string, end_month int, end_day int, "
              "end_time string, start_day_of_week_use string, end_day_of_week_use string, exported_at timestamp")
    columns = [c.split()[0] for c in schema.split(", ")]
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in (rule, rule, other)], schema)


def test_occurrences_read_the_history_once_and_stay_in_their_task(spark):
    history, seen = reads(spark, recurring_history(spark))
    found = recurring.recurring_occurrences(history)
    # the years come from all rows: the other rule's export is the latest
    assert sorted(r.year for r in found.collect()) == [2020, 2021, 2022]
    assert seen.value == 3
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("Generate") < plan.index("RepartitionByExpression")
    executed = found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in executed[:executed.index("Generate")]


def test_closed_days_read_the_history_once(spark):
    history, seen = reads(spark, recurring_history(spark))
    assert sorted((r.year, r.closed_days) for r in recurring.closed_days_per_year(history).collect()) == [(2020, 10), (2021, 10), (2022, 10)]
    assert seen.value == 3


def test_categories_are_learned_from_one_read_of_the_history(spark):
    rows = [(i, "P", "QUOTA" if i % 2 else "CLOSURE", "1", None, None if i > 7 else "Limits" if i % 2 else "Controls") for i in range(10)]
    history, seen = reads(spark, spark.createDataFrame(
        rows, "regulation_id long, fmp string, management_type string, value string, notes string, management_category string"))
    assert {r.regulation_id: r.predicted_category for r in predict.predict_missing_category(history).collect()} == {8: "Controls", 9: "Limits"}
    assert seen.value == 10
