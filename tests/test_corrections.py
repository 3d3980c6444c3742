"""Test delivered corrections against a full rebuild from exports corrected with reference SQL."""

import duckdb
import pytest

from salesfloor.jobs.corrections import FEATURE_FEEDS, GoalAllocationPipeline
from salesfloor.plans.deliveries.queries import deliveries_to_goals
from salesfloor.plans.statements import build_statement
from salesfloor.sources.schemas import SOURCE_TABLES
from salesfloor.sources.tables import open_folder
from tests.comparing import assert_rows_equal, run_sql
from tests.plans import get_shuffle_partitionings
from tests.stopping import stop_in

ASSOCIATE_DAY_KEY = ("business_date", "store_number", "sales_associate")


def corrected(feed) -> str:
    table = feed.export.name
    row_id_col = next(iter(feed.export.columns))
    cast_exprs = (
        f"cells['{header.lower()}']::{dtype.removesuffix('_ntz')} AS {name}"
        for header, (name, dtype) in zip(feed.headers, feed.columns, strict=True)
    )
    select_list = ", ".join(name for name, _ in feed.columns)
    key_columns = [name for name, _ in feed.columns[:3]]
    valid_lines_sql = f"""(SELECT arrived_at, file_id, line_nbr, {", ".join(cast_exprs)} FROM ({build_statement("checked_lines")})
                 WHERE file_name = '{feed.file_name}' AND reason IS NULL)"""
    if table not in ("associate_goals", "reported_sales"):
        row_id_expr = f"(SELECT max({row_id_col}) FROM {table}) + row_number() OVER (ORDER BY file_id, line_nbr)"
        return f"FROM {table} UNION ALL SELECT {row_id_expr}, {select_list} FROM {valid_lines_sql}"
    return f"""
        SELECT * FROM {table} ANTI JOIN {valid_lines_sql} USING ({", ".join(key_columns)})
        UNION ALL SELECT -row_number() OVER (), {select_list} FROM {valid_lines_sql}
        WHERE {" AND ".join(f"{k} IS NOT NULL" for k in key_columns)}
        QUALIFY row_number() OVER (PARTITION BY {", ".join(key_columns)}
                                   ORDER BY arrived_at DESC, file_id DESC, line_nbr DESC) = 1"""


def rebuilt(name: str, folder: str):
    """Run a reference query and null out the negative placeholder IDs that upserted rows need as join keys."""
    null_id_exprs = ", ".join(
        f"if({row_id} < 0, NULL, {row_id}) AS {row_id}"
        for row_id in ("goal_row", "report_row")
    )
    return run_sql(
        f"SELECT * REPLACE ({null_id_exprs}) FROM ({build_statement(name)})", folder
    )


@pytest.fixture(scope="module")
def corrected_folder(awkward_folder, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corrected")
    statements = {feed.export.name: corrected(feed) for feed in FEATURE_FEEDS}
    with duckdb.connect() as conn:
        for export in SOURCE_TABLES:
            conn.read_parquet(f"{awkward_folder}/{export.name}.parquet").create_view(
                export.name
            )
        for name in (export.name for export in SOURCE_TABLES):
            conn.sql(statements.get(name, f"FROM {name}")).write_parquet(
                f"{folder}/{name}.parquet"
            )
    return str(folder)


@pytest.fixture(scope="module")
def delivered_goals(spark, awkward_folder):
    return deliveries_to_goals(spark.newSession(), awkward_folder)


def test_goal_join_shuffles_feature_rows_once(delivered_goals):
    conf = delivered_goals.sparkSession.conf
    conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    exchanges = get_shuffle_partitionings(delivered_goals.select("*"))
    conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sum("spgh_2w_smooth" in exchange for exchange in exchanges) == 1


def test_query_matches_full_rebuild_from_corrected_exports(
    delivered_goals, awkward_folder, corrected_folder
):
    actual = delivered_goals.toArrow()

    def null_safe_join_condition(right_table: str, *columns: str) -> str:
        return " AND ".join(
            f"rebuilt.{name} IS NOT DISTINCT FROM {right_table}.{name}"
            for name in columns
        )

    with duckdb.connect() as conn:
        conn.register("rebuilt", rebuilt("associate_feature_table", corrected_folder))
        conn.register("allocated", rebuilt("blended_goal_allocation", corrected_folder))
        conn.register(
            "first_build",
            run_sql(build_statement("associate_feature_table"), awkward_folder),
        )
        conn.register(
            "merged", run_sql(build_statement("merge_goal_deliveries"), awkward_folder)
        )
        expected = conn.sql(
            f"""
            SELECT rebuilt.*, file_id AS goal_file_id, previous_goal, allocated_goal
            FROM rebuilt JOIN allocated ON {null_safe_join_condition("allocated", *ASSOCIATE_DAY_KEY, "goal_row", "report_row")}
            LEFT JOIN merged ON {null_safe_join_condition("merged", *ASSOCIATE_DAY_KEY)}
            LEFT JOIN (SELECT {", ".join(ASSOCIATE_DAY_KEY)}, max(goal) AS previous_goal FROM first_build GROUP BY ALL) earlier
                ON {null_safe_join_condition("earlier", *ASSOCIATE_DAY_KEY)}"""
        ).to_arrow_table()
    assert_rows_equal(actual, expected.select(actual.schema.names))
    assert any(
        row["goal_file_id"] and row["goal"] != row["previous_goal"]
        for row in actual.to_pylist()
    )


def test_pipeline_is_idempotent_with_out_of_order_batches_and_crash(
    spark, tmp_path, awkward_folder, corrected_folder
):
    exports = open_folder(spark, awkward_folder)
    pipeline = GoalAllocationPipeline(spark, str(tmp_path))
    with stop_in(pipeline.features, "replace_partitions"):
        pipeline.run(exports, exports.drop_files.filter("file_id > 12"))
    pipeline.run(exports, exports.drop_files.filter("file_id <= 19"))
    assert_rows_equal(
        pipeline.features.read(), rebuilt("associate_feature_table", corrected_folder)
    )
    assert pipeline.goals.read().count() == pipeline.features.read().count()

    quarantined_rows = pipeline.sources.quarantine.read().collect()
    assert len({(row.file_id, row.line_nbr) for row in quarantined_rows}) == len(
        quarantined_rows
    )
    assert {"null_key", "bad_value"} <= {row.reason for row in quarantined_rows}
