"""End-to-end ingest jobs that load source data into raw tables with cursor state and audit records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit

from siltflow.functions.lineage import RUN_NO
from siltflow.functions.times import timestamp_to_utc_ntz
from siltflow.models.repos import FEED_REPOS, LISTED_REPOS, REPOS
from siltflow.operators.cursors import CURSOR_AFTER
from siltflow.plans.adopt import import_raw_tables
from siltflow.plans.ingest import read_batch_reports, ingest, write_loads
from siltflow.plans.lines import profile_column_completeness, ingest_json_folder
from siltflow.plans.upkeep import compact_raw_tables
from siltflow.queries import inputs
from siltflow.sources.deliveries import Delivery, build_delivery_from_pages
from siltflow.sources.files import read_table, write_json_lines
from siltflow.storage.lake import Lake


def ingest_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load saved API responses into an empty lake, and return the raw table."""
    lake = Lake.temporary(spark)
    ingest(
        lake, LISTED_REPOS, build_delivery_from_pages(inputs.api_pages(spark, data_dir))
    )
    return inputs.load_stored_repos(
        lake,
        """org string, id bigint, updated_at timestamp, run_no int, name string, language string,
        stargazers_count bigint, owner__login string, license__key string, has_discussions boolean,
        pushed_at timestamp""",
    )


def ingest_resume_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume from the saved cursors, upsert the feed into the landed tables, and return the root table."""
    lake = Lake.temporary(spark)
    import_raw_tables(
        lake,
        FEED_REPOS,
        inputs.load_landed_tables(spark, data_dir),
        audit=read_table(spark, data_dir, "load_log"),
        state=inputs.cursor_state(spark, data_dir),
    )
    report = ingest(
        lake,
        FEED_REPOS,
        Delivery(read_table(spark, data_dir, "repo_feed")),
        rewrite=True,
    )
    if not report.loads:
        compact_raw_tables(lake, FEED_REPOS)
    return inputs.load_stored_repos(
        lake,
        """id bigint, updated_at timestamp, name string, language string, stargazers_count bigint,
        owner__login string, archived boolean, record_id bigint""",
    )


def ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash before the last load's audit record is written, restart, and report each batch."""
    feed_df = read_table(spark, data_dir, "repo_feed")
    is_last_run = col(RUN_NO) == feed_df.agg(F.max(RUN_NO)).first()[0]
    lake = Lake.temporary(spark)
    ingest(lake, FEED_REPOS, Delivery(feed_df.filter(~is_last_run)))
    # Write this load's rows and cursors without committing it to the audit log.
    write_loads(lake, FEED_REPOS, Delivery(feed_df.filter(is_last_run)))

    restarted_lake = Lake(spark, lake.root)
    ingest(restarted_lake, FEED_REPOS, Delivery(feed_df))
    # All loads are now committed, so another run is a no-op.
    ingest(restarted_lake, FEED_REPOS, Delivery(feed_df))

    batch_keys = ["org", RUN_NO]
    raw_df = restarted_lake.visible(
        restarted_lake.raw(REPOS.name), "org string, run_no int, _load_id string"
    )
    return (
        read_batch_reports(restarted_lake, FEED_REPOS)
        .drop("records")
        .join(
            feed_df.groupBy(batch_keys).agg(
                count_distinct("record_id").alias("records")
            ),
            batch_keys,
        )
        .join(raw_df.groupBy(batch_keys).count(), batch_keys, "left")
        .select(
            *batch_keys,
            "status",
            "records",
            coalesce("count", lit(0)).alias("rows_landed"),
            timestamp_to_utc_ntz(CURSOR_AFTER).alias(CURSOR_AFTER),
        )
    )


def ingest_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load JSON Lines files with schema inference, and report the resulting tables and columns."""
    lake = Lake.temporary(spark)
    landing_dir = f"{lake.root}/landing"
    write_json_lines(read_table(spark, data_dir, "repo_json"), landing_dir)
    ingest_json_folder(lake, REPOS.name, landing_dir)
    return (
        profile_column_completeness(lake, REPOS.name)
        .groupBy("table_name", "column_name")
        .agg(F.sum("row_count").alias("table_rows"), F.sum("filled").alias("filled"))
    )
