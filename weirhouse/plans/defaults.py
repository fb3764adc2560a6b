"""Schemas, file formats and default job dates for the messaging data lake."""

from datetime import date, datetime

from pyspark.sql.types import ArrayType, DecimalType, LongType, StructField, StructType

from weirhouse.sources.csv_files import CsvFormat
from weirhouse.sources.parquet_files import ParquetFormat

TODAY = date(2024, 5, 30)
DAYS_BACK = 5
RUN_TIME = datetime(2024, 5, 31)
# Timestamp that splits the feed into two batches.
CUTOVER = datetime(2024, 5, 1)
# Models are trained on data before this timestamp and score the rest.
TRAINING_END = datetime(2024, 5, 10)

# Value that loads write to the descripcion column.
DESCRIPTION = "Holis"

MESSAGE_SCHEMA = (
    StructType()
    .add("comunicacion_id", "string")
    .add("user_id", "string")
    .add("fecha", "string")
    .add("estado", "string")
)
RECORD_SCHEMA = StructType([StructField("record_id", LongType()), *MESSAGE_SCHEMA]).add(
    "received_at", "timestamp_ntz"
)

LANDED_CSV = CsvFormat(
    StructType()
    .add("comunicacion_id", "long")
    .add("user_id", "long")
    .add("fecha", "date")
    .add("estado", "string")
    .add("nota", "string")
)
LANDED_PARQUET = ParquetFormat(
    StructType([*MESSAGE_SCHEMA])
    .add("envio", StructType().add("via", "string").add("costo", DecimalType(10, 2)))
    .add(
        "intentos",
        ArrayType(StructType().add("numero", "integer").add("codigo", "string")),
    )
)
LANDED_FORMATS = (LANDED_CSV, LANDED_PARQUET)
