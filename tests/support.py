"""Test helpers for building small tables, comparing results and reading reports."""

import csv
import io
import os
import threading
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from daybook.operators import skew
from daybook.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}


def get_sample_data_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a schema such as ``"id bigint, name string"``."""
    columns = dict(column.split(" ") for column in schema.split(", "))
    return spark.createDataFrame(
        _to_arrow_table(columns, [dict(zip(columns, row)) for row in rows])
    )


def append_parquet_file(data_dir: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Append rows to a table in the data directory as a new Parquet file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file, then rename it, so a running stream never reads a partial file.
    temp_path = table_dir / "_draft"
    final_path = table_dir / f"{len(os.listdir(table_dir))}.parquet"
    pq.write_table(_to_arrow_table(SCHEMAS[table_name], rows), temp_path)
    temp_path.rename(final_path)


def write_tables(
    data_dir: Path, tables: Mapping[str, list[dict]], files: int = 1
) -> str:
    """Write every input table to the data directory. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        for file_index in range(files):
            append_parquet_file(
                data_dir, table_name, tables.get(table_name, [])[file_index::files]
            )
    return str(data_dir)


def to_csv_bytes(
    rows: Iterable[Sequence[str]], line_endings: Sequence[str] = ("\n",)
) -> bytes:
    """Serialize rows to CSV bytes, cycling through the given line endings."""
    records = []
    for index, row in enumerate(rows):
        csv.writer(buffer := io.StringIO()).writerow(row)
        records.append(
            buffer.getvalue().removesuffix("\r\n")
            + line_endings[index % len(line_endings)]
        )
    return "".join(records).encode()


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset, rounding floating-point values."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(_round_if_float, row)) for row in rows)


def run_sql(data_dir: str, query: str) -> duckdb.DuckDBPyConnection:
    """Run a query in DuckDB against the tables in the data directory."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'")
    return connection.execute(query)


def assert_matches_sql(result_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that the result has the same columns, value types and rows as the DuckDB query."""
    cursor = run_sql(data_dir, query)
    assert result_df.columns == [column[0] for column in cursor.description]
    expected = to_multiset(cursor.fetchall())
    actual = to_multiset(result_df)
    assert _get_column_types(actual) == _get_column_types(expected)
    missing = list(expected - actual)
    extra = list(actual - expected)
    assert not missing and not extra, f"missing {missing[:3]}, extra {extra[:3]}"


def read_report(
    report_dir: Path, delimiter: str = "\t"
) -> tuple[list[str], list[list[str]]]:
    """Read a report with Python's CSV reader and return its header and rows in order."""
    headers, rows = set(), []
    for part_path in sorted(Path(report_dir).glob("part-*")):
        with part_path.open(newline="", encoding="utf-8") as part_file:
            header, *part_rows = csv.reader(part_file, delimiter=delimiter)
        headers.add(tuple(header))
        rows += part_rows
    [header] = headers
    return list(header), rows


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().executedPlan().toString()


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute the query and count the rows written by shuffles that include the given column."""

    def sum_shuffle_records(plan) -> int:
        if plan.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(plan.executedPlan())
        if plan.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(plan.plan())
        shuffles_column = plan.nodeName() == "Exchange" and column in list(
            plan.schema().fieldNames()
        )
        node_records = (
            plan.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_column
            else 0
        )
        return node_records + sum(
            sum_shuffle_records(plan.children().apply(n))
            for n in range(plan.children().size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


@contextmanager
def plans_run(spark: SparkSession):
    """Yield a list that is populated on exit with the physical plan of each query in the block."""

    def get_recent_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        store = spark._jsparkSession.sharedState().statusStore()
        executions = store.executionsList(max(0, store.executionsCount() - 200), 200)
        return [executions.apply(index) for index in range(executions.size())]

    plans = []
    baseline_id = max((e.executionId() for e in get_recent_executions()), default=-1)
    yield plans
    plans += [
        e.physicalPlanDescription()
        for e in get_recent_executions()
        if e.executionId() > baseline_id
    ]
    assert plans


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]):
    """Override Spark session configuration for the duration of a ``with`` block."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


@contextmanager
def plans_as_at_scale(spark: SparkSession):
    """Force large-table plans on small tables: shuffle joins, salting and many partitions."""
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, large_table_conf), mock.patch.multiple(
        skew, SAMPLE_FRACTION=1.0, MIN_SAMPLED_ROWS=2
    ):
        yield


@contextmanager
def losing_shuffle_output(spark: SparkSession, every_seconds: float, times: int = 12):
    """Periodically unregister shuffle map outputs to force Spark to recompute stages."""
    spark_env = spark._jsc.sc().env()
    stop_event = threading.Event()

    def unregister_map_outputs():
        for _ in range(times):
            if stop_event.wait(every_seconds):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    fault_injector = threading.Thread(target=unregister_map_outputs)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()


def _round_if_float(cell: object) -> object:
    if isinstance(cell, list):
        return tuple(cell)
    return round(cell, 9) if isinstance(cell, float) else cell


def _get_column_types(rows: Iterable[tuple]) -> list[set[type]]:
    return [
        {type(cell) for cell in column if cell is not None} for column in zip(*rows)
    ]


def _to_arrow_table(columns: Mapping[str, str], rows: Iterable[dict]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)
