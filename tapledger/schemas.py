"""Schemas of the input and output tables.

Column names come from the fare system's feeds and are partly Indonesian: *waktu transaksi* is the
tap time, *tanggal* the date, *pelanggan* a customer, *jumlah* a count, *tarif* the fare, and *rute
realisasi* the route that a bus actually ran.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tapledger.errors import InputError

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def drop_fields(schema: StructType, *names: str) -> StructType:
    """Return the schema without the named fields."""
    return StructType([field for field in schema if field.name not in names])


def _taps(
    device_columns: tuple[str, str], time_type: DataType, **derived_columns: DataType
) -> StructType:
    return make_schema(
        line_no=LONG,
        uuid=STRING,
        waktu_transaksi=time_type,
        **dict.fromkeys(device_columns, STRING),
        card_number_var=STRING,
        card_type_var=STRING,
        balance_before_int=INT,
        fare_int=INT,
        balance_after_int=INT,
        transcode_txt=STRING,
        gate_in_boo=BOOLEAN,
        p_latitude_flo=DOUBLE,
        p_longitude_flo=DOUBLE,
        status_var=STRING,
        free_service_boo=BOOLEAN,
        insert_on_dtm=time_type,
        **derived_columns,
    )


def _make_report_schema(**group_columns: DataType) -> StructType:
    return make_schema(
        tanggal=DATE,
        **group_columns,
        gate_in_boo=BOOLEAN,
        jumlah_pelanggan=LONG,
        total_amount=LONG,
    )


_SHELTER_GATE_COLUMNS = ("shelter_name_var", "terminal_name_var")
_BUS_READER_COLUMNS = ("armada_id_var", "no_body_var")

SHELTER_TAPS = _taps(_SHELTER_GATE_COLUMNS, STRING)
BUS_TAPS = _taps(_BUS_READER_COLUMNS, STRING)
BUS_ASSIGNMENTS = make_schema(
    line_no=LONG, tanggal_realisasi=STRING, bus_body_no=STRING, rute_realisasi=STRING
)
SHELTER_CORRIDORS = make_schema(
    shelter_name_var=STRING, corridor_code=INT, corridor_name=STRING
)
ROUTES = make_schema(route_code=STRING, route_name=STRING)
SOURCE_LINES = make_schema(
    line_no=LONG, feed=STRING, file_name=STRING, line_text=STRING
)

SOURCE_SCHEMAS = {
    "shelter_taps": SHELTER_TAPS,
    "bus_taps": BUS_TAPS,
    "bus_assignments": BUS_ASSIGNMENTS,
    "shelter_corridors": SHELTER_CORRIDORS,
    "routes": ROUTES,
}
INPUT_SCHEMAS = {**SOURCE_SCHEMAS, "source_lines": SOURCE_LINES}

CLEAN_SHELTER_TAPS = _taps(_SHELTER_GATE_COLUMNS, TIMESTAMP_NTZ, is_pelanggan=BOOLEAN)
CLEAN_BUS_TAPS = _taps(
    _BUS_READER_COLUMNS, TIMESTAMP_NTZ, is_pelanggan=BOOLEAN, no_body_var_std=STRING
)

REPORT_CARD_TYPE = _make_report_schema(card_type_var=STRING)
REPORT_FARE = _make_report_schema(tarif=INT)
REPORT_ROUTE = _make_report_schema(route_code=STRING, route_name=STRING)
STACKED_REPORTS = StructType(
    [
        *make_schema(report=STRING),
        *_make_report_schema(group_key=STRING, route_name=STRING),
    ]
)


def require_columns(actual_columns: list[str], schema: StructType, table: str) -> None:
    """Raise an :class:`InputError` naming the table and its missing columns, if there are any."""
    missing = [name for name in schema.names if name not in actual_columns]
    if missing:
        raise InputError(f"{table} lacks the column(s) {', '.join(missing)}")


def conform_to_schema(df: DataFrame, schema: StructType, table: str) -> DataFrame:
    """Select and cast the schema's columns in order. Extra columns are dropped; missing ones raise."""
    if df.schema == schema:
        return df
    require_columns(df.columns, schema, table)
    return df.selectExpr(
        *[
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        ]
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can recognize as empty."""
    columns = [
        f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema
    ]
    return spark.range(1).selectExpr(*columns).limit(0)
