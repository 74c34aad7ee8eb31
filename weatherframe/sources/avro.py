"""Avro sinks and sources for the weather-record and peak-pair exports.

The Avro data source is addressed by its class name, which works where the
short name ``avro`` is not registered. The schema of an export is an Avro
JSON schema supplied at run time: it fixes field names and types, and its
``order`` attributes give the sort order of the exported rows.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

# Schema of the distinct-reading export (weather records).
WEATHER_RECORD_SCHEMA = """{
  "type": "record",
  "name": "WeatherRecord",
  "fields": [
    {"name": "stationId", "type": "string", "order": "ascending"},
    {"name": "temperature", "type": "float", "order": "descending"},
    {"name": "year", "type": "string"}
  ]
}"""

# Schema of the key of the yearly-peak export.
PEAK_KEY_SCHEMA = """{
  "type": "record",
  "name": "WeatherRecord",
  "fields": [
    {"name": "year", "type": ["string", "null"], "order": "descending"},
    {"name": "temperature", "type": ["float", "null"], "order": "descending"}
  ]
}"""

_SPARK_TYPES = {
    "string": "string",
    "float": "float",
    "double": "double",
    "int": "int",
    "long": "bigint",
    "boolean": "boolean",
}


def _fields(avsc: str | dict) -> list[dict]:
    schema = json.loads(avsc) if isinstance(avsc, str) else avsc
    return schema["fields"]


def _base_type(avro_type) -> tuple[str, bool]:
    """Spark type name of an Avro field type and whether it admits null."""
    if isinstance(avro_type, list):
        non_null = [t for t in avro_type if t != "null"]
        if len(non_null) != 1:
            raise ValueError(f"unsupported Avro union {avro_type!r}")
        return _base_type(non_null[0])[0], True
    if isinstance(avro_type, dict):
        raise ValueError(f"unsupported nested Avro type {avro_type!r}")
    if avro_type not in _SPARK_TYPES:
        raise ValueError(f"unsupported Avro type {avro_type!r}")
    return _SPARK_TYPES[avro_type], False


def conform_to_schema(df: DataFrame, avsc: str | dict, prefix: str = "") -> list[Column]:
    """Columns shaped to an Avro record schema: its field names, in its order,
    cast to its types (an integer year becomes text for a string field)."""
    out = []
    for field in _fields(avsc):
        spark_type, _ = _base_type(field["type"])
        out.append(F.col(prefix + field["name"]).cast(spark_type).alias(field["name"]))
    return out


def schema_sort_order(avsc: str | dict, prefix: str = "") -> list[Column]:
    """Sort columns from the ``order`` attribute of each field, in field order.

    ``ascending`` is the default, ``descending`` reverses, and ``ignore``
    leaves the field out of sorting and grouping.
    """
    order = []
    for field in _fields(avsc):
        direction = field.get("order", "ascending")
        if direction == "ignore":
            continue
        column = F.col(prefix + field["name"])
        order.append(column.desc() if direction == "descending" else column.asc())
    return order


def order_by_schema(df: DataFrame, avsc: str | dict, prefix: str = "") -> DataFrame:
    """Rows in the order an Avro schema's ``order`` attributes define."""
    return df.orderBy(*schema_sort_order(avsc, prefix))


def one_per_key(df: DataFrame, avsc: str | dict) -> DataFrame:
    """One row for each value of the fields that the schema doesn't ignore.

    Ignored fields take their smallest value, each for itself. Without any, nothing changes.
    """
    names = [field["name"] for field in _fields(avsc)]
    ignored = [field["name"] for field in _fields(avsc) if field.get("order") == "ignore"]
    if not ignored:
        return df
    keys = [name for name in names if name not in ignored]
    return df.groupBy(*keys).agg(*[F.min(name).alias(name) for name in ignored]).select(*names)


def key_value_schema(key_avsc: str | dict, value_type: str = "string") -> str:
    """Schema of Avro key/value pair records wrapping a key record schema."""
    key = json.loads(key_avsc) if isinstance(key_avsc, str) else key_avsc
    return json.dumps(
        {
            "type": "record",
            "name": "KeyValuePair",
            "namespace": "org.apache.avro.mapreduce",
            "doc": "A key/value pair",
            "fields": [
                {"name": "key", "type": key, "doc": "The key"},
                {"name": "value", "type": value_type, "doc": "The value"},
            ],
        }
    )


def write_avro(df: DataFrame, path: str, avsc: str, mode: str = "overwrite") -> None:
    """Write rows as uncompressed Avro container files under a given schema.

    ``overwrite`` replaces only ``path``.
    """
    (
        df.write.format(AVRO_FORMAT)
        .mode(mode)
        .option("avroSchema", avsc)
        .option("compression", "uncompressed")
        .save(path)
    )


def write_weather_records(records: DataFrame, path: str, avsc: str = WEATHER_RECORD_SCHEMA) -> None:
    """Export weather records: conformed to the schema, sorted by its order."""
    conformed = one_per_key(records.select(*conform_to_schema(records, avsc)), avsc)
    write_avro(order_by_schema(conformed, avsc), path, avsc)


def write_peak_pairs(pairs: DataFrame, path: str, key_avsc: str = PEAK_KEY_SCHEMA) -> None:
    """Export (key, value) peak pairs sorted by the key schema's order."""
    key_cols = conform_to_schema(pairs, key_avsc, prefix="key.")
    shaped = pairs.select(F.struct(*key_cols).alias("key"), F.col("value").cast("string"))
    ordered = order_by_schema(shaped, key_avsc, prefix="key.")
    write_avro(ordered, path, key_value_schema(key_avsc))


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    """Rows of Avro container files."""
    return spark.read.format(AVRO_FORMAT).load(path)


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """Rows of earlier Avro exports under ``path`` with the file each came from.

    Weather-record exports give ``stationId``, ``temperature``, ``year``;
    peak exports give ``key`` and ``value``; both gain ``export_path``, the
    layout the merge jobs take.
    """
    return read_avro(spark, path).withColumn("export_path", F.col("_metadata.file_path"))
