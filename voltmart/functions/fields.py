"""Field positions and type conversions for export records."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zero-based position of each field in an export record. The other positions hold exporter metadata.
FIELD_POSITIONS = {
    "vin_prefix": 8,
    "county": 9,
    "city": 10,
    "state": 11,
    "postal_code": 12,
    "model_year": 13,
    "make": 14,
    "model": 15,
    "ev_type": 16,
    "cafv_eligibility": 17,
    "electric_range": 18,
    "base_msrp": 19,
    "legislative_district": 20,
    "dol_vehicle_id": 21,
    "vehicle_location": 22,
    "electric_utility": 23,
    "census_tract": 24,
}
RECORD_LENGTH = max(FIELD_POSITIONS.values()) + 1
NUMERIC_FIELDS = ("model_year", "electric_range", "base_msrp", "legislative_district")

_SAFE_INTEGER = r"\A[0-9]{1,18}\z"
_DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
_NUMBER = rf"\A *{_DECIMAL} *\z"
_POINT = rf"(?i)\A *POINT *\( *({_DECIMAL} +{_DECIMAL}) *\) *\z"


def field(name: str, record: Column | str = "fields") -> Column:
    """Return a field's raw string value, or null if the record is null or too short."""
    return F.get(record, FIELD_POSITIONS[name])


def whole_number(text: Column) -> Column:
    """Parse a decimal string as a long, rounding half away from zero; return null on invalid input or overflow."""
    rounded = text.try_cast("decimal(38,0)").try_cast("long")
    return F.when(text.rlike(_SAFE_INTEGER), text.cast("long")).when(
        text.rlike(_NUMBER), rounded
    )


def clean_make(text: Column) -> Column:
    """Normalise a make to its stored form: trimmed and upper case."""
    return F.upper(F.trim(text))


def parse_coordinates(text: Column) -> tuple[Column, Column]:
    """Parse WKT ``POINT (lon lat)`` into coordinates without range checks; both are null for any other input."""
    coordinates = F.regexp_extract(text, _POINT, 1)
    lon, lat = (
        F.when(
            coordinates != "", F.substring_index(coordinates, " ", index).cast("double")
        )
        for index in (1, -1)
    )
    return lon, lat


def is_valid_coordinate(lon: Column, lat: Column) -> Column:
    return lon.between(-180, 180) & lat.between(-90, 90)


def make_point(lon: Column, lat: Column) -> Column:
    """Build a ``struct<lon, lat>``, or return null if a coordinate is missing or out of range."""
    return F.when(
        is_valid_coordinate(lon, lat), F.struct(lon.alias("lon"), lat.alias("lat"))
    )
