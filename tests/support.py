"""Shared test helpers: Spark session setup, input builders and assertions. All rows built here are synthetic."""

import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadcast.columns import FEATURE_TYPES, WEATHER_VARIABLES
from loadcast.plain_sql import build_statement
from loadcast.session import session_builder
from loadcast.sources.tables import SCHEMAS

START = datetime(2025, 1, 6, tzinfo=UTC)


def start_session() -> SparkSession:
    """Start a local session in a time zone with a half-hour offset and unusual DST, which must not affect results."""
    settings = {
        "spark.sql.session.timeZone": "Australia/Lord_Howe",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = (
        session_builder("loadcast-tests")
        .master("local[*]")
        .config(map=settings)
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def hour(offset: float) -> datetime:
    """Return the timestamp ``offset`` hours after ``START``, a Monday at 00:00 UTC."""
    return START + timedelta(hours=offset)


def arrow_table(rows: Iterable[Sequence | dict], ddl: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(ddl, ddl)))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_dataframe(
    spark: SparkSession, rows: Iterable[Sequence | dict], ddl: str
) -> DataFrame:
    """Build a DataFrame from rows. ``ddl`` is a DDL schema string or the name of an input table."""
    return spark.createDataFrame(arrow_table(rows, ddl))


def write_input_file(
    data_dir: str, name: str, rows: Iterable[Sequence | dict] | pa.Table
) -> Path:
    """Append one Parquet file to an input table."""
    path = Path(data_dir, f"{name}.parquet", f"{uuid.uuid4()}.parquet")
    path.parent.mkdir(exist_ok=True)
    pq.write_table(
        rows if isinstance(rows, pa.Table) else arrow_table(rows, name), path
    )
    return path


def read_input(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(Path(data_dir, f"{name}.parquet"))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first and timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def to_pandas(result: DataFrame | pa.Table) -> pd.DataFrame:
    """Convert to pandas with a canonical row order and timezone-naive UTC timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    fields = [
        pa.field(
            f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type
        )
        for f in table.schema
    ]
    sortable = [field for field in fields if not pa.types.is_nested(field.type)]
    sort_fields = sorted(sortable, key=lambda field: pa.types.is_floating(field.type))
    return (
        table.cast(pa.schema(fields))
        .sort_by([(f.name, "ascending") for f in sort_fields])
        .to_pandas()
    )


def run_reference_sql(data_dir: str, name: str) -> pd.DataFrame:
    """Run the named reference SQL statement against the input tables in DuckDB."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return to_pandas(pa.table(connection.sql(build_statement(name)).arrow()))


def assert_frames_equal(
    result: DataFrame | pd.DataFrame,
    expected: DataFrame | pd.DataFrame,
    tolerance: float = 1e-9,
) -> None:
    result, expected = (
        df if isinstance(df, pd.DataFrame) else to_pandas(df)
        for df in (result, expected)
    )
    pd.testing.assert_frame_equal(
        result, expected, check_exact=False, rtol=1e-12, atol=tolerance
    )


def mape_by_series(df: pd.DataFrame) -> dict[int, float]:
    errors = (df.demand_mwh - df.prediction).abs() / df.demand_mwh.abs().clip(
        lower=2.0**-52
    )
    return errors.groupby(df.series_id).mean().dropna().to_dict()


def champion_mapes(data_dir: str, features: pd.DataFrame) -> dict[int, float]:
    """Compute the MAPE of each usable champion model in the input by scoring its series' feature rows term by term."""
    predictions = pd.Series(float("nan"), features.index)
    for series_id, terms in run_reference_sql(data_dir, "champion_terms").groupby(
        "series_id"
    ):
        series_features = features[features.series_id == series_id]
        contributions = (
            t.weight * (series_features[t.feature].astype(float) - t.center) / t.scale
            for t in terms.dropna().itertuples()
        )
        predictions[series_features.index] = terms.intercept.iloc[0] + sum(
            contributions
        )
    return mape_by_series(features.assign(prediction=predictions))


def make_record(period: datetime | str | None, value, **fields) -> dict:
    text = f"{period:%Y-%m-%dT%H}" if isinstance(period, datetime) else period
    return {"period": text, "respondent": "QAAA", "type": "D", "value": value, **fields}


def make_page(
    page_id: int, pulled_at: datetime, content: list | str | None, total=None, **fields
) -> dict:
    """Build a raw demand page from a list of records or a literal response body."""
    if isinstance(content, list):
        content = json.dumps(
            {
                "response": {
                    "total": len(content) if total is None else total,
                    "data": content,
                }
            }
        )
    request_fields = {
        "pull_id": page_id,
        "series_id": 1,
        "respondent": "QAAA",
        "page_offset": 0,
        "page_length": 5000,
    }
    return {
        "page_id": page_id,
        "pulled_at": pulled_at,
        "landed_at": pulled_at,
        "body": content,
        **request_fields,
        **fields,
    }


def make_payload(
    payload_id: int,
    pulled_at: datetime,
    content: list | str | None,
    location_id: int = 1,
    **arrays,
) -> dict:
    """Build a raw weather payload from a list of local times or a literal body. Omitted arrays default to all ones."""
    if isinstance(content, list):
        default_arrays = {name: [1.0] * len(content) for name in WEATHER_VARIABLES}
        content = json.dumps({"hourly": {"time": content, **default_arrays, **arrays}})
    timestamps = {"pulled_at": pulled_at, "landed_at": pulled_at}
    return {
        "payload_id": payload_id,
        "location_id": location_id,
        "body": content,
        **timestamps,
    }


def make_instance(**fields) -> dict:
    """Build a valid scoring instance with every feature set to 1 or False, then apply the overrides in ``fields``."""
    return {
        name: False if data_type == "boolean" else 1
        for name, data_type in FEATURE_TYPES.items()
    } | fields


def make_request(
    request_id: int, content: list | str | None, series_id: int = 1
) -> dict:
    body = json.dumps({"instances": content}) if isinstance(content, list) else content
    return {
        "request_id": request_id,
        "series_id": series_id,
        "received_at": hour(request_id),
        "body": body,
    }


def make_term(
    feature: str | None, weight: float | None, center: float = 0.0, scale: float = 1.0
) -> dict:
    return {"feature": feature, "center": center, "scale": scale, "weight": weight}


def make_model_version(
    model_id: int, series_id: int = 1, run_id: int = 1, **fields
) -> dict:
    id_fields = {
        "model_id": model_id,
        "series_id": series_id,
        "run_id": run_id,
        "version": str(model_id),
    }
    return {**id_fields, "family": "ols", "registered_at": hour(model_id), **fields}
