"""The monthly extract schema and its mapping from source workbook headers."""

from typing import NamedTuple


class Field(NamedTuple):
    """A column definition: workbook header, extract column name and Spark type."""

    header: str
    name: str
    type: str

    @property
    def cell(self) -> str:
        """Name of the raw column that holds the unvalidated string value."""
        return self.header.lower()


# Registry headers required in every monthly workbook, in schema order.
FIELDS = (
    Field("MES", "month_key", "bigint"),
    Field("CONFIG_VEHICULO", "vehicle_config", "string"),
    Field("CODMUNICIPIOORIGEN", "origin_code", "bigint"),
    Field("MUNICIPIOORIGEN", "origin_name", "string"),
    Field("CODMUNICIPIODESTINO", "dest_code", "bigint"),
    Field("MUNICIPIODESTINO", "dest_name", "string"),
    Field("CODMERCANCIA", "commodity_code", "bigint"),
    Field("MERCANCIA", "commodity", "string"),
    Field("VIAJESTOTALES", "trips", "bigint"),
    Field("KILOGRAMOS", "kg", "double"),
    Field("KILOMETROS", "km", "double"),
    Field("VALORESPAGADOS", "paid", "double"),
    Field("VIAJESVALORCERO", "zero_value_trips", "bigint"),
    Field("VIAJESLIQUIDOS", "liquid_trips", "bigint"),
    Field("GALONES", "gallons", "double"),
    Field("KILOMETROSREGRESO", "return_km", "double"),
    Field("KILOGRAMOSREGRESO", "return_kg", "double"),
)

_FIELDS_BY_NAME = {field.name: field for field in FIELDS}
MONTH = _FIELDS_BY_NAME["month_key"]
COMMODITY = _FIELDS_BY_NAME["commodity"]
TRIPS = _FIELDS_BY_NAME["trips"]

# Measures that must be numeric and non-negative. They are validated in schema order.
_MEASURE_NAMES = {
    "trips",
    "kg",
    "km",
    "paid",
    "zero_value_trips",
    "liquid_trips",
    "gallons",
}
MEASURES = tuple(field for field in FIELDS if field.name in _MEASURE_NAMES)

REQUIRED_HEADERS = [field.header for field in FIELDS]
RAW_COLUMNS = [field.cell for field in FIELDS]
SHIPMENT_COLUMNS = [field.name for field in FIELDS]

RAW_SCHEMA = ", ".join(f"{name} string" for name in RAW_COLUMNS)
SHIPMENT_SCHEMA = ", ".join(f"{field.name} {field.type}" for field in FIELDS)

# Separates the origin and destination names in a lane key.
LANE_SEPARATOR = " → "

# Per-lane metrics in an index document, listed after the lane name.
LANE_METRICS = ["rate", "change_pct", "residual_pct", "trips", "z", "density"]
