"""Column roles of the raw on-time extract.

The lists below are the domain knowledge of the flight job: which raw columns are
typed and how, which are categories, which leak the outcome and must never reach
the model, and the fixed order of the numeric features.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The 29 columns of a raw extract file, in their documented order.
EXTRACT_COLUMNS: tuple[str, ...] = (
    "Year", "Month", "DayofMonth", "DayOfWeek", "DepTime", "CRSDepTime", "ArrTime",
    "CRSArrTime", "UniqueCarrier", "FlightNum", "TailNum", "ActualElapsedTime",
    "CRSElapsedTime", "AirTime", "ArrDelay", "DepDelay", "Origin", "Dest", "Distance",
    "TaxiIn", "TaxiOut", "Cancelled", "CancellationCode", "Diverted", "CarrierDelay",
    "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay",
)

# Columns typed as 32-bit integers, then the one typed as float.
INT_COLUMNS: tuple[str, ...] = (
    "Year", "Month", "DayofMonth", "DayOfWeek", "DepTime", "CRSDepTime", "CRSArrTime",
    "FlightNum", "CRSElapsedTime", "ArrDelay", "DepDelay", "TaxiOut", "Cancelled",
)
FLOAT_COLUMNS: tuple[str, ...] = ("Distance",)

# Categorical inputs, in the order their one-hot blocks are laid out.
CATEGORICAL_COLUMNS: tuple[str, ...] = ("Origin", "Dest", "UniqueCarrier", "TailNum")

# Columns only known after landing (they would leak the label).
FORBIDDEN_COLUMNS: tuple[str, ...] = (
    "ArrTime", "ActualElapsedTime", "AirTime", "TaxiIn", "Diverted", "CarrierDelay",
    "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay",
)

# Columns that are read but not used as features.
UNUSED_COLUMNS: tuple[str, ...] = ("Year", "CancellationCode", "Cancelled")

# Numeric features, in slot order 0-10.
NUMERIC_FEATURES: tuple[str, ...] = (
    "Month", "DayofMonth", "DayOfWeek", "DepTime", "CRSDepTime", "CRSArrTime",
    "FlightNum", "CRSElapsedTime", "DepDelay", "Distance", "TaxiOut",
)

LABEL = "ArrDelay"


@dataclass(frozen=True)
class FeatureSpec:
    """Everything the preparation needs to know about a raw table."""

    keep_condition: str = "Cancelled = '0'"
    int_columns: tuple[str, ...] = INT_COLUMNS
    float_columns: tuple[str, ...] = FLOAT_COLUMNS
    categorical: tuple[str, ...] = CATEGORICAL_COLUMNS
    forbidden: tuple[str, ...] = FORBIDDEN_COLUMNS
    unused: tuple[str, ...] = UNUSED_COLUMNS
    numeric_features: tuple[str, ...] = NUMERIC_FEATURES
    label: str = LABEL
    # Nulls filled after indexing: text columns, then numeric ones.
    string_fills: dict = field(default_factory=lambda: {"TailNum": "Unknown"})
    numeric_fills: tuple[str, ...] = ("ArrDelay", "CRSElapsedTime")
    features_col: str = "features"

    @property
    def index_columns(self) -> tuple[str, ...]:
        return tuple(f"Index{c}" for c in self.categorical)

    @property
    def vector_columns(self) -> tuple[str, ...]:
        return tuple(f"Vec{c}" for c in self.categorical)

    @property
    def drop_columns(self) -> tuple[str, ...]:
        return self.forbidden + self.unused + self.categorical + self.index_columns

    @property
    def assembled_columns(self) -> tuple[str, ...]:
        return self.numeric_features + self.vector_columns

    @property
    def unfilled_numeric(self) -> tuple[str, ...]:
        return tuple(c for c in self.numeric_features if c not in self.numeric_fills)


FLIGHTS = FeatureSpec()
