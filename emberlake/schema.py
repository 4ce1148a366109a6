"""Schemas and column mappings shared by every stage of the lake.

A vehicle rating has thirteen fields.  They travel as CSV columns, as JSON
keys on the stream, as columns of the landed raw zone, and as inputs to the
reports.  The names differ between those forms, so this module is the single
place that states how they correspond.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Record fields in record order, with their Spark type in the typed record.
RECORD_FIELDS: list[tuple[str, T.DataType]] = [
    ("marca", T.StringType()),
    ("modelo", T.StringType()),
    ("clase_vehiculo", T.StringType()),
    ("anio", T.IntegerType()),
    ("tamano_motor", T.DoubleType()),
    ("cilindros", T.IntegerType()),
    ("transmision", T.StringType()),
    ("tipo_combustible", T.StringType()),
    ("consumo_ciudad", T.DoubleType()),
    ("consumo_carretera", T.DoubleType()),
    ("consumo_combinado", T.DoubleType()),
    ("consumo_mpg", T.IntegerType()),
    ("emisiones_co2", T.IntegerType()),
]
RECORD_COLUMNS = [name for name, _ in RECORD_FIELDS]
TEXT_FIELDS = [n for n, t in RECORD_FIELDS if isinstance(t, T.StringType)]
INT_FIELDS = [n for n, t in RECORD_FIELDS if isinstance(t, T.IntegerType)]
FLOAT_FIELDS = [n for n, t in RECORD_FIELDS if isinstance(t, T.DoubleType)]

# JSON message keys for the record fields: two keys carry the letter ñ.
JSON_KEYS = {name: name for name in RECORD_COLUMNS}
JSON_KEYS["anio"] = "año"
JSON_KEYS["tamano_motor"] = "tamaño_motor"
JSON_KEY_ORDER = [JSON_KEYS[n] for n in RECORD_COLUMNS]

# CSV header names of the source files, in the standard header order.
CSV_COLUMNS = [
    "MODELYEAR", "MAKE", "MODEL", "VEHICLECLASS", "ENGINESIZE", "CYLINDERS",
    "TRANSMISSION", "FUELTYPE", "FUELCONSUMPTION_CITY", "FUELCONSUMPTION_HWY",
    "FUELCONSUMPTION_COMB", "FUELCONSUMPTION_COMB_MPG", "CO2EMISSIONS",
]

# Record field fed by each CSV column.
CSV_TO_FIELD = {
    "MAKE": "marca",
    "MODEL": "modelo",
    "VEHICLECLASS": "clase_vehiculo",
    "MODELYEAR": "anio",
    "ENGINESIZE": "tamano_motor",
    "CYLINDERS": "cilindros",
    "TRANSMISSION": "transmision",
    "FUELTYPE": "tipo_combustible",
    "FUELCONSUMPTION_CITY": "consumo_ciudad",
    "FUELCONSUMPTION_HWY": "consumo_carretera",
    "FUELCONSUMPTION_COMB": "consumo_combinado",
    "FUELCONSUMPTION_COMB_MPG": "consumo_mpg",
    "CO2EMISSIONS": "emisiones_co2",
}
FIELD_TO_CSV = {v: k for k, v in CSV_TO_FIELD.items()}

# Numeric CSV columns in the order in which a reject's cause is looked for.
NUMERIC_CSV_CHECK_ORDER = [
    "MODELYEAR", "ENGINESIZE", "CYLINDERS", "FUELCONSUMPTION_CITY",
    "FUELCONSUMPTION_HWY", "FUELCONSUMPTION_COMB", "FUELCONSUMPTION_COMB_MPG",
    "CO2EMISSIONS",
]

# Cell values that mean "no value" in the incoming CSV files.
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None", "#N/A", "<NA>"]

RECORD_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RECORD_FIELDS])

# The landed raw zone as discovered from JSON lines: integers widen to BIGINT
# and the date partition is text.
LAKE_SCHEMA = T.StructType(
    [
        T.StructField(n, T.LongType() if isinstance(t, T.IntegerType) else t, True)
        for n, t in RECORD_FIELDS
    ]
    + [T.StructField("processing_date", T.StringType(), True)]
)

STREAM_RECORD_SCHEMA = T.StructType([
    T.StructField("record_id", T.StringType()),
    T.StructField("sequence_number", T.LongType()),
    T.StructField("partition_key", T.StringType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("data", T.StringType()),
])

TRANSFORM_BATCH_SCHEMA = T.StructType([
    T.StructField("invocation_id", T.StringType()),
    T.StructField("delivery_stream", T.StringType()),
    T.StructField("invoked_at", T.TimestampType()),
    T.StructField("records", T.ArrayType(T.StructType([
        T.StructField("recordId", T.StringType()),
        T.StructField("approximateArrivalTimestamp", T.LongType()),
        T.StructField("data", T.StringType()),
    ]))),
])

CSV_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

BY_MAKE_SCHEMA = T.StructType([
    T.StructField("marca", T.StringType()),
    T.StructField("total_modelos", T.LongType()),
    T.StructField("emisiones_promedio", T.DoubleType()),
    T.StructField("consumo_promedio", T.DoubleType()),
    T.StructField("emisiones_minimas", T.IntegerType()),
    T.StructField("emisiones_maximas", T.IntegerType()),
    T.StructField("tamano_motor_promedio", T.DoubleType()),
])

BY_VEHICLE_CLASS_SCHEMA = T.StructType([
    T.StructField("clase_vehiculo", T.StringType()),
    T.StructField("total_vehiculos", T.LongType()),
    T.StructField("emisiones_promedio", T.DoubleType()),
    T.StructField("consumo_ciudad_promedio", T.DoubleType()),
    T.StructField("consumo_carretera_promedio", T.DoubleType()),
    T.StructField("cilindros_promedio", T.DoubleType()),
])

DATABASE = "fuel_consumption_db"
LAKE_TABLE = "vehicle_fuel_data"
#: The only column of a raw zone whose lines are not all JSON objects.
WHOLE_RECORD = "record"
