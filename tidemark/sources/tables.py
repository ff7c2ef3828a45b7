"""Reading the raw extracts with their declared schemas.

Each table is a Parquet data set named ``<name>.parquet`` under a tables
folder.  Declaring the schema (instead of inferring it) pins the types the
operators rely on, fails fast on drifted extracts, and lets Catalyst prune
columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "job_history": (
        "server_name string, instance_id bigint, job_id string, step_id int, step_name string, "
        "sql_message_id int, sql_severity int, message string, run_status int, run_date int, "
        "run_time int, run_duration int, retries_attempted int, collected_at timestamp"
    ),
    "agent_jobs": (
        "server_name string, job_id string, name string, description string, enabled int, "
        "owner_name string, category_id int, category_name string, category_class int, "
        "category_type int, date_created timestamp_ntz, date_modified timestamp_ntz, "
        "last_run_date int, last_run_time int, last_run_duration int, last_run_outcome int, "
        "last_outcome_message string"
    ),
    "job_steps": (
        "server_name string, job_id string, step_id int, step_uid string, step_name string, "
        "subsystem string, command string, database_name string, database_user_name string, "
        "output_file_name string, retry_attempts int, retry_interval int, os_run_priority int, "
        "last_run_outcome int, last_run_duration int, last_run_date int, last_run_time int"
    ),
    "job_schedules": (
        "server_name string, job_id string, schedule_id int, schedule_name string, enabled int, "
        "freq_type int, freq_interval int, freq_subday_type int, freq_subday_interval int, "
        "freq_relative_interval int, freq_recurrence_factor int, active_start_time int, "
        "active_end_time int, next_run_date int, next_run_time int"
    ),
    "agent_alerts": (
        "server_name string, id int, name string, event_source string, message_id int, severity int, "
        "enabled int, delay_between_responses int, last_occurrence_date int, last_occurrence_time int, "
        "last_response_date int, last_response_time int, count_reset_date int, count_reset_time int, "
        "notification_message string, include_event_description int, database_name string, "
        "event_description_keyword string, occurrence_count int, job_id string, has_notification int, "
        "flags int, performance_condition string, category_id int, category_name string"
    ),
    "invoice_lines": (
        "line_id bigint, order_number string, line_number int, order_date date, due_date date, "
        "ship_date date, product_key bigint, customer_key bigint, territory string, currency string, "
        "order_qty int, unit_price decimal(18,2), discount_pct double, amount decimal(18,2), "
        "loaded_at timestamp"
    ),
    "products": (
        "product_key bigint, product_code string, product_name string, product_group string, "
        "category string, subcategory string, list_price decimal(18,2), color string, size string, "
        "valid_from date, status string"
    ),
    "account_balances": (
        "snapshot_date date, account_id bigint, account_name string, balance decimal(18,2), currency string"
    ),
    "catalog_objects": (
        "object_id bigint, database_name string, schema_name string, name string, type string, "
        "type_desc string, parent_object_id bigint, create_date timestamp_ntz, modify_date timestamp_ntz, "
        "is_ms_shipped boolean, description string, "
        "partitions array<struct<index_id:int,index_type:int,partition_number:int,rows:bigint>>"
    ),
    "catalog_columns": (
        "object_id bigint, column_id int, name string, system_type string, user_type string, "
        "max_length int, precision int, scale int, is_nullable boolean, is_identity boolean, "
        "is_computed boolean, is_ansi_padded boolean, default_name string, default_definition string, "
        "description string"
    ),
    "alert_pulls": (
        "pull_id bigint, alert_key bigint, server_name string, name string, occurrence_count int, "
        "last_occurrence_date int, last_occurrence_time int, last_response_date int, last_response_time int, "
        "collected_at timestamp"
    ),
    "foreign_key_columns": (
        "constraint_object_id bigint, constraint_name string, constraint_column_id int, "
        "parent_object_id bigint, parent_column_id int, referenced_object_id bigint, "
        "referenced_column_id int"
    ),
    "report_usage": (
        "report_name string, report_path string, report_type string, database_name string, "
        "object_name string, used_for string"
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw extract with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_source(
    spark: SparkSession,
    location: str,
    *,
    fmt: str = "parquet",
    schema: str | None = None,
    query: str | None = None,
    options: dict[str, str] | None = None,
    rename: dict[str, str] | None = None,
    types: dict[str, str] | None = None,
) -> DataFrame:
    """Load a table from a parameterised source, then rename and cast columns.

    ``location`` is a path for file formats or a JDBC URL with ``fmt="jdbc"``;
    with JDBC, ``query`` is pushed down to the database as a subquery so the
    filtering happens at the source.  For files, ``query`` is a statement that
    names their rows ``{source}``.  Renaming a column that is not there is an
    error.
    """
    reader = spark.read.format(fmt)
    if schema:
        reader = reader.schema(schema)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    if fmt == "jdbc":
        reader = reader.option("url", location)
        reader = reader.option("query", query) if query else reader
        df = reader.load()
    else:
        df = reader.load(location)
        df = spark.sql(query, source=df) if query else df
    missing = set(rename or {}) - set(df.columns)
    if missing:
        raise ValueError(f"no such columns to rename: {', '.join(sorted(missing))}")
    if rename:
        df = df.withColumnsRenamed(rename)
    if types:
        df = df.withColumns({c: df[c].cast(t) for c, t in types.items()})
    return df


def collapse_copies(df: DataFrame) -> DataFrame:
    """Collapse exact copies from overlapping pulls (a hash ``distinct`` over the selected columns)."""
    return df.distinct()
