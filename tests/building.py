"""Helpers for building small input tables from Python rows."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tapledger.schemas import INPUT_SCHEMAS


def tap(line_no: int, time: str | None = "2026-03-02 08:00:00", **values) -> dict:
    """Build a default customer tap-in valid for either feed, with ``values`` as overrides."""
    return {
        "line_no": line_no,
        "uuid": f"id{line_no}",
        "waktu_transaksi": time,
        "insert_on_dtm": time,
        "shelter_name_var": "North",
        "terminal_name_var": "Gate A",
        "armada_id_var": "U1",
        "no_body_var": "QHF-057",
        "card_number_var": "0001",
        "card_type_var": "Blue",
        "fare_int": 100,
        "gate_in_boo": True,
        "status_var": "S",
        **values,
    }


def write_tables(data_dir: Path, **rows: list) -> str:
    """Write every input table from dicts or tuples; omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows.get(name, [])
        ]
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_all_files(root_dir: str) -> dict[str, bytes]:
    """Return the contents of every file under a directory, keyed by relative path."""
    file_paths = [path for path in Path(root_dir).rglob("*") if path.is_file()]
    return {str(path.relative_to(root_dir)): path.read_bytes() for path in file_paths}
