"""Declared schemas of the source tables and the warehouse.

Source tables are the twelve operational tables; warehouse tables are the five
dimensions and three facts. A warehouse column is ``(name, type, max_length)``;
``max_length`` (characters) is set for bounded strings and checked on load.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

ID = "bigint"
NTZ = "timestamp_ntz"
COORD = "decimal(11,8)"

# Source tables: column name -> declared Spark type, in stored order.
SOURCE_TABLES: dict[str, dict[str, str]] = {
    "airline": {"airline_id": ID, "iata": "string", "airlinename": "string", "base_airport": ID},
    "airport": {"airport_id": ID, "iata": "string", "icao": "string", "name": "string"},
    "airport_geo": {
        "airport_id": ID,
        "city": "string",
        "country": "string",
        "latitude": COORD,
        "longitude": COORD,
    },
    "airplane": {"airplane_id": ID, "capacity": "int", "type_id": ID, "airline_id": ID},
    "airplane_type": {"type_id": ID, "identifier": "string", "description": "string"},
    "employee": {
        "employee_id": ID,
        "firstname": "string",
        "lastname": "string",
        "birthdate": "date",
        "sex": "string",
        "department": "string",
        "salary": "decimal(8,2)",
        "city": "string",
        "country": "string",
    },
    "flightschedule": {
        "flightno": "string",
        "departure": "string",
        "arrival": "string",
        "monday": "boolean",
        "tuesday": "boolean",
        "wednesday": "boolean",
        "thursday": "boolean",
        "friday": "boolean",
        "saturday": "boolean",
        "sunday": "boolean",
    },
    "passenger": {"passenger_id": ID, "passportno": "string", "firstname": "string", "lastname": "string"},
    "passengerdetails": {
        "passenger_id": ID,
        "street": "string",
        "city": "string",
        "sex": "string",
        "birthdate": "date",
        "zip": "string",
    },
    "flight": {
        "flight_id": ID,
        "flightno": "string",
        "from": ID,
        "to": ID,
        "departure": NTZ,
        "arrival": NTZ,
        "airline_id": ID,
        "airplane_id": ID,
    },
    "booking": {
        "booking_id": ID,
        "flight_id": ID,
        "passenger_id": ID,
        "seat": "string",
        "price": "decimal(10,2)",
    },
    "flight_log": {
        "flight_log_id": ID,
        "log_date": NTZ,
        "user": "string",
        "flight_id": ID,
        "flightno_old": "string",
        "flightno_new": "string",
        "from_old": ID,
        "to_old": ID,
        "from_new": ID,
        "to_new": ID,
        "departure_old": NTZ,
        "arrival_old": NTZ,
        "departure_new": NTZ,
        "arrival_new": NTZ,
        "airplane_id_old": ID,
        "airplane_id_new": ID,
        "airline_id_old": ID,
        "airline_id_new": ID,
        "comment": "string",
    },
}

SOURCE_TABLE_NAMES = tuple(SOURCE_TABLES)

# Columns the load and analysis jobs read from each source table.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "airline": ("airline_id", "iata", "airlinename", "base_airport"),
    "airport": ("airport_id", "iata", "icao", "name"),
    "airport_geo": ("airport_id", "city", "country", "latitude", "longitude"),
    "airplane": ("airplane_id", "capacity", "type_id", "airline_id"),
    "airplane_type": ("type_id", "identifier", "description"),
    "employee": (
        "employee_id", "firstname", "lastname", "birthdate", "sex",
        "department", "salary", "city", "country",
    ),
    "flightschedule": (
        "flightno", "departure", "arrival", "monday", "tuesday", "wednesday",
        "thursday", "friday", "saturday", "sunday",
    ),
    "passenger": ("passenger_id", "passportno", "firstname", "lastname"),
    "passengerdetails": ("passenger_id", "street", "city", "sex", "birthdate", "zip"),
    "flight": ("flight_id", "flightno", "from", "to", "departure", "arrival", "airline_id", "airplane_id"),
    "booking": ("booking_id", "flight_id", "passenger_id", "seat", "price"),
    "flight_log": tuple(SOURCE_TABLES["flight_log"]),
}


_SIMPLE_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "double": T.DoubleType(),
}


def spark_type(type_: str) -> T.DataType:
    """The Spark DataType of a declared type name such as ``decimal(10,2)``."""
    if type_.startswith("decimal("):
        precision, scale = type_[len("decimal("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SIMPLE_TYPES[type_]


@dataclass(frozen=True)
class Column:
    name: str
    type: str
    max_length: int | None = None


def _c(name: str, type_: str, max_length: int | None = None) -> Column:
    return Column(name, type_, max_length)


@dataclass(frozen=True)
class WarehouseTable:
    """A warehouse table: surrogate key, natural order and declared columns."""

    name: str
    key: str
    order_by: tuple[str, ...]
    columns: tuple[Column, ...]
    partition_by: tuple[str, ...] = ()

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def value_columns(self) -> tuple[Column, ...]:
        """Declared columns other than the surrogate key."""
        return tuple(c for c in self.columns if c.name != self.key)

    def spark_schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c.name, spark_type(c.type), True) for c in self.columns]
        )


_DAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")

# Warehouse tables: the surrogate key, the declared columns (with their string
# lengths), then the natural ids the transforms also emit.
WAREHOUSE_TABLES: dict[str, WarehouseTable] = {
    t.name: t
    for t in (
        WarehouseTable(
            "dim_airline", "airline_key", ("airline_id",),
            (
                _c("airline_key", ID), _c("iata", "string", 2), _c("airlinename", "string", 30),
                _c("base_airport_id", ID), _c("base_airport_name", "string", 50),
                _c("country", "string", 50), _c("airline_id", ID), _c("latitude", COORD),
                _c("longitude", COORD), _c("city", "string"),
            ),
        ),
        WarehouseTable(
            "dim_airport", "airport_key", ("airport_id",),
            (
                _c("airport_key", ID), _c("iata", "string", 3), _c("icao", "string", 4),
                _c("airport_name", "string", 50), _c("city", "string", 50),
                _c("country", "string", 50), _c("latitude", COORD), _c("longitude", COORD),
                _c("airport_id", ID),
            ),
        ),
        WarehouseTable(
            "dim_airplane", "airplane_key", ("airplane_id",),
            (
                _c("airplane_key", ID), _c("capacity", "int"), _c("type_id", ID),
                _c("type_identifier", "string", 50), _c("type_description", "string"),
                _c("airline_id", ID), _c("airplane_id", ID),
            ),
        ),
        WarehouseTable(
            "dim_passenger", "passenger_key", ("passenger_id",),
            (
                _c("passenger_key", ID), _c("passportno", "string", 9),
                _c("firstname", "string", 100), _c("lastname", "string", 100),
                _c("address", "string", 255), _c("city", "string", 100),
                _c("country", "string", 100), _c("passenger_id", ID), _c("gender", "string"),
                _c("birthdate", "date"), _c("zip", "string"),
            ),
        ),
        WarehouseTable(
            "dim_employee", "employee_key", ("employee_id",),
            (
                _c("employee_key", ID), _c("firstname", "string", 100),
                _c("lastname", "string", 100), _c("birthdate", "date"), _c("sex", "string", 1),
                _c("department", "string", 20), _c("salary", "decimal(8,2)"),
                _c("city", "string", 100), _c("country", "string", 100), _c("employee_id", ID),
            ),
        ),
        WarehouseTable(
            "fact_flight", "flight_key", ("flight_id",),
            (
                _c("flight_key", ID), _c("flightno", "string", 8), _c("from_airport_id", ID),
                _c("to_airport_id", ID), _c("departure", NTZ), _c("arrival", NTZ),
                _c("airline_id", ID), _c("airplane_id", ID), _c("schedule_departure", "string", 8),
                _c("schedule_arrival", "string", 8),
                *(_c(d, "boolean") for d in _DAYS),
                _c("flight_id", ID),
            ),
        ),
        WarehouseTable(
            "fact_booking", "booking_key", ("booking_id",),
            (
                _c("booking_key", ID), _c("booking_id", ID), _c("flight_id", ID),
                _c("passenger_id", ID), _c("seat", "string", 4), _c("price", "decimal(10,2)"),
            ),
            partition_by=("load_run", "load_batch"),
        ),
        WarehouseTable(
            "fact_flight_log", "flight_log_key", ("flight_log_id",),
            (
                _c("flight_log_key", ID), _c("flight_log_id", ID), _c("log_date", NTZ),
                _c("user", "string", 100), _c("flight_id", ID), _c("flightno_old", "string", 8),
                _c("flightno_new", "string", 8), _c("from_old", ID), _c("to_old", ID),
                _c("from_new", ID), _c("to_new", ID), _c("departure_old", NTZ),
                _c("arrival_old", NTZ), _c("departure_new", NTZ), _c("arrival_new", NTZ),
                _c("airplane_id_old", ID), _c("airplane_id_new", ID), _c("airline_id_old", ID),
                _c("airline_id_new", ID), _c("comment", "string", 200),
            ),
            partition_by=("load_run", "load_batch"),
        ),
    )
}

WAREHOUSE_TABLE_NAMES = tuple(WAREHOUSE_TABLES)

# The delay model's inputs.
MODEL_FEATURES = ("departure_hour", "weekday", "duration_minutes", "from_airport_id", "to_airport_id")
MODEL_LABEL = "is_delayed"


def source_schema(table: str) -> T.StructType:
    """The declared StructType of a source table."""
    return T.StructType(
        [
            T.StructField(name, spark_type(type_), True)
            for name, type_ in SOURCE_TABLES[table].items()
        ]
    )
