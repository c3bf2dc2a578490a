"""Declared schemas of the project's input tables and a strict reader.

Schemas are declared rather than inferred, and a declared column that the
stored table lacks is an error instead of a column of NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D, _TS, _DT, _B = (
    T.StringType(),
    T.LongType(),
    T.IntegerType(),
    T.DoubleType(),
    T.TimestampType(),
    T.DateType(),
    T.BooleanType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TABLE_SCHEMAS: dict[str, T.StructType] = {
    "snapshot_edges": _schema(
        ("source_file", _S), ("src_id", _L), ("dst_id", _L), ("value_satoshi", _L), ("value_usd", _D)
    ),
    "snapshot_files": _schema(
        ("file_path", _S), ("resolution", _S), ("byte_size", _L), ("written_at", _TS)
    ),
    "transfers": _schema(
        ("tx_hash", _S),
        ("output_index", _I),
        ("ts", _TS),
        ("src_id", _L),
        ("dst_id", _L),
        ("value_satoshi", _L),
        ("value_usd", _D),
        ("op_return", _S),
        ("ingested_at", _TS),
    ),
    "addresses": _schema(("address", _S), ("entity_id", _L), ("kind", _S), ("first_seen", _TS)),
    "service_tags": _schema(
        ("entity_id", _L),
        ("name", _S),
        ("category", _S),
        ("tag_source", _S),
        ("confidence", _D),
        ("tagged_at", _TS),
    ),
    "coin_prices": _schema(("ts", _TS), ("price_source", _S), ("price_usd", _D), ("volume_coin", _D)),
    "market_events": _schema(
        ("event_id", _L),
        ("event_date", _DT),
        ("end_date", _DT),
        ("kind", _S),
        ("title", _S),
        ("description", _S),
        ("severity", _I),
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def check_columns(present: list[str], schema: T.StructType, where: str) -> None:
    have = {c.lower() for c in present}
    missing = [f.name for f in schema.fields if f.name.lower() not in have]
    if missing:
        raise ValueError(f"{where} lacks declared column(s) {missing}")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``tables_dir`` with its declared schema."""
    path = table_path(tables_dir, name)
    schema = TABLE_SCHEMAS[name]
    check_columns(spark.read.parquet(path).columns, schema, path)
    return spark.read.schema(schema).parquet(path)
