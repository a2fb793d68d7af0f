"""Write small input tables from tuples. Times are given in epoch seconds and may be fractional."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from thermowatch.sources.tables import SCHEMAS

MIDNIGHT = 1_709_251_200
DAY = 86_400

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
}


def create_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    columns = {}
    for index, (column, data_type) in enumerate(
        field.split() for field in SCHEMAS[name].split(",")
    ):
        values = [row[index] for row in rows]
        if data_type == "timestamp":
            micros = [
                None if value is None else round(value * 10**6) for value in values
            ]
            columns[column] = pa.array(micros, pa.timestamp("us", "UTC"))
        else:
            columns[column] = pa.array(values, _ARROW_TYPES[data_type])
    return pa.table(columns)


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write every input table to `folder` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_readings(*series: tuple[str, list[tuple[float, float]]]) -> list[tuple]:
    """Build readings with no arrival delay from (device, [(time, temperature), ...]) pairs."""
    points = [
        (device, t, temperature)
        for device, values in series
        for t, temperature in values
    ]
    return [
        (index, device, t, t, temperature, None)
        for index, (device, t, temperature) in enumerate(points)
    ]


def format_iso_time(t: float) -> str:
    return (datetime(1970, 1, 1, tzinfo=UTC) + timedelta(seconds=t // 1)).strftime(
        "%Y-%m-%dT%H:%M:%SZ"
    )


def payload(device: str | None, t: float, temperature: float | None) -> bytes:
    value = None if temperature is None else str(temperature)
    return json.dumps(
        {
            "timestamp": format_iso_time(t),
            "deviceId": device,
            "sensor1Value": value,
            "sensor2Value": "50",
        }
    ).encode()


def csv_text(points: list[tuple[float, float | None]], line_end: str = "\n") -> str:
    lines = [
        "timestamp,sensor1value",
        *(
            f"{format_iso_time(t)},{'' if value is None else value}"
            for t, value in points
        ),
    ]
    return line_end.join(lines) + line_end
