"""Test scheduled jobs across multiple runs: output tables, run logs, rule changes and compaction."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from furrowlake import run_flows
from furrowlake.bronze.backfill import BRONZE_SINKS, THREE_RUNS, replay
from furrowlake.gold.customers import CUSTOMER_VIEW_SQL
from furrowlake.plans.farm import FARM_TABLES_SQL, GOLD_VIEWS, run_farm_job
from furrowlake.plans.runs import refresh_log
from furrowlake.plans.shop import (
    SHOP_TABLES_SQL,
    refine_shop,
    rule_change_reprocess,
    read_run_log,
    build_shop_flows,
)
from furrowlake.plans.upkeep import compact_events, events_compaction, compact_edit_logs
from furrowlake.session import run_concurrently
from furrowlake.silver.events import CLEAN_EVENTS_SQL
from furrowlake.sources.exports import APP_EVENTS, ORDER_CHANGES, PRODUCT_EXPORTS
from tests.brute_force import compute_view_metrics
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    list_data_files,
    collect_rows,
    run_sql,
    sample_data_dir,
)


def test_farm_job_updates_tables_incrementally_and_logs_changes(
    spark, lake, rough_data, tmp_path
):
    merge_datasets = {ORDER_CHANGES, PRODUCT_EXPORTS}
    view_rows = {view.name: [] for view in GOLD_VIEWS}
    expected = []
    runs = [
        (BRONZE_SINKS, "<= 10"),
        (merge_datasets, "> 10"),
        (BRONZE_SINKS.keys() - merge_datasets, "> 10"),
        ((), ""),
    ]

    def assert_table_matches_sql(name):
        layer, table = name.split(".")
        actual_df = (
            getattr(lake, layer)
            .table(table)
            .read()
            .drop("_ingested_at", "_ingested_year_month")
        )
        assert_matches_sql(actual_df, FARM_TABLES_SQL[name], str(tmp_path))

    for run_no, (datasets, delivery_filter) in enumerate(runs, 1):
        for dataset in datasets:
            Path(folder := tmp_path / f"{dataset.name}.parquet").mkdir(exist_ok=True)
            pq.write_table(
                run_sql(
                    f"FROM {dataset.name} WHERE drop_no {delivery_filter}", rough_data
                ),
                folder / f"{run_no}.parquet",
            )
        files_before = list_data_files(lake)
        run_farm_job(lake, str(tmp_path))
        changed_paths = " ".join(
            path for path, _ in list_data_files(lake) ^ files_before
        )
        assert ("field_conditions" in changed_paths, bool(changed_paths)) == (
            run_no in (1, 3),
            run_no < 4,
        )
        for view in GOLD_VIEWS:
            previous_rows, view_rows[view.name] = (
                view_rows[view.name],
                run_sql(
                    FARM_TABLES_SQL[f"gold.{view.name}"], str(tmp_path)
                ).to_pylist(),
            )
            expected.append(
                (
                    run_no,
                    view.name,
                    *compute_view_metrics(
                        previous_rows, view_rows[view.name], view.keys, view.control
                    ),
                )
            )
    run_concurrently(spark, assert_table_matches_sql, FARM_TABLES_SQL)
    assert_rows_equal(
        refresh_log(lake).read().drop("recomputed", "last_edits", "last_facts"),
        expected,
    )
    assert_rows_equal(
        read_run_log(lake).where("run_no = 4").drop("gold_rows"), [(4, *[0] * 8)]
    )


def test_rule_change_applies_retroactively_to_all_tables(spark, rough_data):
    def compute_metrics(delivery_filter, total_rule):
        def build_subquery(sql):
            return f"({sql.replace('order_total_eur >= 0', total_rule)})"

        order_queries = (
            "FROM order_changes",
            SHOP_TABLES_SQL["silver.orders_quarantine"],
            SHOP_TABLES_SQL["silver.orders_curated"],
        )
        statement = f"""
        SELECT {", ".join(f"(SELECT count(*) FROM {build_subquery(sql)})" for sql in order_queries)},
               count(*), sum(total_orders), sum(total_spent_eur), sum(total_events)
        FROM {build_subquery(CUSTOMER_VIEW_SQL)}"""
        return collect_rows(
            run_sql(
                statement,
                rough_data,
                app_events=delivery_filter,
                order_changes=delivery_filter,
            )
        )[0]

    old_rule = "order_total_eur >= 0"
    new_rule = "(order_total_eur >= 0 OR op_type = 'D')"
    expected = [
        compute_metrics("drop_no <= 10", old_rule),
        compute_metrics("drop_no <= 10", new_rule),
        compute_metrics("true", new_rule),
    ]
    assert expected[0] != expected[1]
    assert_rows_equal(
        rule_change_reprocess(spark, rough_data),
        [(run_no, *row) for run_no, row in enumerate(expected, 1)],
    )


def test_compaction_enables_data_skipping_by_time_or_customer(spark):
    data_dir = sample_data_dir("sf0.01")
    compacted_df = events_compaction(spark, data_dir)
    assert_matches_sql(compacted_df.drop("data_file"), CLEAN_EVENTS_SQL, data_dir)
    events = compacted_df.toArrow().to_pandas()
    for column in ("event_ts", "customer_id"):
        file_stats, values = (
            events.groupby("data_file")[column].agg(["min", "max", "size"]),
            events[column].drop_duplicates(),
        )
        avg_rows_scanned = sum(
            size * values.between(low, high).mean()
            for low, high, size in file_stats.to_numpy()
        )
        assert len(file_stats) == 16 and avg_rows_scanned < 0.4 * len(events)


@pytest.mark.parametrize("first_run_with_gold", [0, 1])
def test_flows_resume_after_compaction(spark, first_run_with_gold):
    data_dir = sample_data_dir("sf0.001")
    for run, lake in enumerate(
        replay(spark, data_dir, [APP_EVENTS, ORDER_CHANGES], THREE_RUNS)
    ):
        if run in (first_run_with_gold, 2):
            refine_shop(lake)
        else:
            run_flows(build_shop_flows(lake))
        if run < 2:
            compact_events(lake, min_files=2)
            compact_edit_logs(lake)
    assert_matches_sql(
        spark.table(f"{lake.prefix}silver.events_curated").drop("_batch"),
        CLEAN_EVENTS_SQL,
        data_dir,
    )
    assert_matches_sql(
        spark.table(f"{lake.prefix}gold.customer_360"), CUSTOMER_VIEW_SQL, data_dir
    )


def test_overlapping_runs_ingest_each_delivery_once(spark):
    data_dir = sample_data_dir("sf0.001")
    *_, lake = replay(
        spark, data_dir, [PRODUCT_EXPORTS], ("drop_no < 3", "drop_no < 3", "true")
    )
    assert_rows_equal(
        lake.bronze.table("products_raw").read().drop("_ingested_at"),
        PRODUCT_EXPORTS.read(spark, data_dir),
    )
