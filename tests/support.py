"""Helpers for comparing results and for building small datasets."""

import json
import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from karatline.sources.dataset import TABLES

START = datetime(2025, 3, 1, tzinfo=UTC)


def at(minutes: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from `START`."""
    return START + timedelta(minutes=minutes, **timedelta_kwargs)


def shared_dataset(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            f"Set TEST_DATA_DIR to the folder that holds the sample dataset {name}."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def tick(
    event_id: str,
    metal: str | None,
    price: float,
    polled_at: datetime | None,
    run: str | None = None,
) -> tuple:
    """Build a price row whose quote and load timestamps equal its poll time."""
    return (event_id, metal, price, polled_at, polled_at, polled_at or START, run)


def message(
    index: int,
    metal: str | None,
    price: object,
    polled_at: datetime,
    run: str = "run",
    delay: float = 0,
) -> tuple:
    """Build a message that reaches the topic `delay` minutes after its poll."""
    timestamp = polled_at.replace(tzinfo=None).isoformat()
    record = {
        "metal": metal,
        "price_usd": price,
        "ingestion_timestamp": timestamp,
        "airflow_run_id": run,
    }
    return (index, index % 3, polled_at + timedelta(minutes=delay), json.dumps(record))


def response(
    index: int,
    polled_at: datetime,
    metals: str | None,
    run: str | None = "run",
    **prices: object,
) -> tuple:
    """Build a successful provider response with a rate for each metal in `prices`."""
    rates = {f"USD{metal}": price for metal, price in prices.items()}
    body = {
        "success": True,
        "timestamp": int(polled_at.timestamp()),
        "base": "USD",
        "rates": rates,
    }
    return (index, index % 2, run, polled_at, metals, 200, json.dumps(body))


def arrow_table(table: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = to_arrow_schema(TABLES[table]).remove_metadata()
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark: SparkSession, table: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with the schema of `table`, filling missing trailing columns with null."""
    return spark.createDataFrame(arrow_table(table, rows), TABLES[table])


def write_dataset(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write a Parquet dataset and return its path. Tables missing from `tables` are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in TABLES:
        pq.write_table(
            arrow_table(table, tables.get(table, ())), data_dir / f"{table}.parquet"
        )
    return str(data_dir)


def write_landing_files(
    landing_dir: Path, table: str, batches: Iterable[Iterable[Sequence]]
) -> None:
    """Add one file per batch to a landing directory, with increasing modification times."""
    landing_dir.mkdir(parents=True, exist_ok=True)
    for batch in batches:
        file_index = len(list(landing_dir.iterdir()))
        path = landing_dir / f"part-{file_index:04}.parquet"
        pq.write_table(arrow_table(table, batch), path)
        os.utime(path, (START.timestamp() + file_index,) * 2)


def data_files(table_dir: Path | str) -> dict[str, set[str]]:
    """Return a table's data file names by partition value. Spark never reuses a file name."""
    partitions = Path(table_dir).glob("*=*")
    return {
        path.name.partition("=")[2]: {file.name for file in path.glob("*.parquet")}
        for path in partitions
    }


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    previous_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in previous_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in their original order, with timestamps as timezone-aware datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple[str, str]:
    """Return a key that sorts by non-float values first, so that rounding errors cannot misalign rows."""
    exact_values = [
        v.timestamp() if isinstance(v, datetime) else v
        for v in row
        if not isinstance(v, float)
    ]
    return repr(exact_values), repr(
        [float(f"{v:.6g}") + 0.0 for v in row if isinstance(v, float)]
    )


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def assert_same_rows(
    actual: DataFrame | pa.Table | list, expected: DataFrame | pa.Table | list
) -> None:
    """Assert that both inputs have the same rows, ignoring order, with a float tolerance of 1e-9."""
    row_lists = (
        result if isinstance(result, list) else collect_rows(result)
        for result in (actual, expected)
    )
    actual_rows, expected_rows = (sorted(rows, key=_sort_key) for rows in row_lists)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} instead of {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(
    result: DataFrame | pa.Table, data_dir: str, sql: str, ignoring: Sequence[str] = ()
) -> None:
    """Assert that the result has the same columns, types and rows as `sql` run on the dataset in DuckDB."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    actual = table.drop_columns(list(ignoring))
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    column_types = [
        [str(dtype).split("[")[0] for dtype in table.schema.types]
        for table in (actual, expected)
    ]
    assert column_types[0] == column_types[1]
    assert_same_rows(actual, expected)
