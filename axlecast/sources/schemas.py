"""Source schema definitions.

``batch`` identifies the batch a row arrived in, and ``seq`` is a unique sequence number giving the
row's arrival order within its source. All other columns may contain duplicates and nulls.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, nanvl


class DeliveryError(ValueError):
    """Raised when a source or one of its required columns is missing."""


@dataclass(frozen=True, eq=False)
class Source:
    """A source's name and schema. ``optional`` columns are not needed to build features."""

    name: str
    columns: Mapping[str, str]
    key: str = "wagnum"
    optional: tuple[str, ...] = ()
    is_csv: bool = False

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    @property
    def data_columns(self) -> dict[str, str]:
        """The columns written by the source system, excluding the ``seq`` and ``batch`` ingestion metadata."""
        return {
            name: dtype
            for name, dtype in self.columns.items()
            if name not in ("seq", "batch")
        }

    def check_columns(
        self,
        path: str,
        actual_columns: Sequence[str],
        required: Sequence[str] | None = None,
    ) -> None:
        """Raise if a required column is missing. Defaults to all but ``optional`` and the ``batch`` partition column."""
        required = required or [
            name
            for name in self.columns
            if name != "batch" and name not in self.optional
        ]
        if missing := [name for name in required if name not in actual_columns]:
            raise DeliveryError(
                f"{path} lacks the required columns {', '.join(missing)}"
            )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns in order and normalize NaN to null, since both represent missing values."""
        return df.select(*(self._column(name) for name in self.columns))

    def _column(self, name: str) -> Column:
        if self.columns[name] == "double":
            return nanvl(col(name), lit(None).cast("double")).alias(name)
        return col(name)


# Daily readings of the kilometres remaining until planned repair (ost_prob), each tagged with a month number.
READINGS = Source(
    "mileage_readings",
    {
        "seq": "bigint",
        "batch": "int",
        "wagnum": "bigint",
        "repdate": "date",
        "month": "bigint",
        "ost_prob": "double",
    },
)

WAGON_ATTRIBUTES = {
    "rod_id": "int",  # wagon type
    "gruz": "double",  # capacity in tonnes
    "cnsi_volumek": "double",  # volume in cubic metres
    "tara": "double",  # tare weight in tonnes
    "cnsi_probeg_dr": "double",  # mileage limit for depot repair, in 1,000 km
    "cnsi_probeg_kr": "double",  # mileage limit for overhaul, in 1,000 km
    "ownertype": "int",  # ownership type
    "norma_km": "double",  # kilometres allowed between repairs, 0 for no limit
    "date_build": "date",
    "srok_sl": "date",  # end of service life
    "design": "string",
}

# Versioned wagon attributes; the latest version by arrival order takes precedence.
PARAMS = Source(
    "wagon_params",
    {"seq": "bigint", "batch": "int", "wagnum": "bigint", **WAGON_ATTRIBUTES},
    optional=("design",),
)

# Effective date of each attribute version, keyed by the version's seq.
PARAM_DATES = Source("wagon_param_dates", {"seq": "bigint", "valid_from": "date"})

# Wagons sent to planned repair. Despite its name, rem_month has daily granularity here.
PLANNED_REPAIRS = Source(
    "planned_repairs",
    {
        "seq": "bigint",
        "batch": "int",
        "wagnum": "bigint",
        "rem_month": "date",
        "month": "bigint",
        "st_id_send": "bigint",
        "st_id_rem": "bigint",
        "distance": "double",
    },
    optional=("st_id_send", "st_id_rem", "distance"),
)

# Unplanned repairs. There is no ID, so the deduplication key is all columns except batch.
RUNNING_REPAIRS = Source(
    "running_repairs",
    {
        "wagnum": "bigint",
        "rem_month": "date",
        "fault_code": "string",
        "st_id_send": "bigint",
        "hours_out": "int",
        "remark": "string",
        "batch": "int",
    },
)

# Daily reports of whether a wagon is loaded, with its current and previous cargo.
MOVEMENTS = Source(
    "wagon_movements",
    {
        "seq": "bigint",
        "batch": "int",
        "wagnum": "bigint",
        "plan_date": "date",
        "isload": "int",
        "fr_id": "bigint",
        "last_fr_id": "bigint",
        "st_id": "bigint",
    },
    optional=("st_id",),
)

# Tariff class, and flags for perishable, bulk and loose bulk cargo.
CARGO_ATTRIBUTES = {
    "fr_class": "int",
    "skoroport": "int",
    "naval": "int",
    "nasip": "int",
}

CARGO = Source(
    "cargo_types", {"fr_id": "bigint", **CARGO_ATTRIBUTES, "batch": "int"}, key="fr_id"
)

# Whether a wagon went to planned repair during the month (target_month) and in its first ten days (target_day).
LABELS = Source(
    "repair_labels",
    {
        "seq": "bigint",
        "batch": "int",
        "wagnum": "bigint",
        "month": "date",
        "target_month": "int",
        "target_day": "int",
    },
    is_csv=True,
)

# The wagons and months to forecast.
REQUESTS = Source(
    "forecast_requests",
    {"seq": "bigint", "wagnum": "bigint", "month": "date"},
    is_csv=True,
)

# Scores from external forecasters for past months.
SCORES = Source(
    "outside_scores",
    {
        "wagnum": "bigint",
        "month": "date",
        "model": "string",
        "p_month": "double",
        "p_day": "double",
    },
)

# Lines of submitted forecast files, with their raw, unparsed field values.
SUBMISSIONS = Source(
    "submissions",
    {
        "seq": "bigint",
        "file_name": "string",
        "wagnum": "bigint",
        "month": "string",
        "target_month": "string",
        "target_day": "string",
    },
)

# The persisted wagon table that attribute batches are upserted into.
WAGONS = Source(
    "wagons",
    {
        "wagnum": "bigint",
        **WAGON_ATTRIBUTES,
        "first_batch": "int",
        "last_batch": "int",
        "changes": "bigint",
    },
)

# The forecast file written by the scoring jobs.
FORECAST = Source(
    "forecast",
    {"wagnum": "bigint", "month": "date", "target_month": "int", "target_day": "int"},
)

FLEET_SOURCES = (READINGS, PARAMS, PLANNED_REPAIRS, RUNNING_REPAIRS, MOVEMENTS, CARGO)
EXPORTED_SOURCES = (*FLEET_SOURCES, LABELS, REQUESTS)


class FleetData(NamedTuple):
    """DataFrames for the six sources used to build features, in ``FLEET_SOURCES`` order."""

    readings: DataFrame
    params: DataFrame
    planned_repairs: DataFrame
    running_repairs: DataFrame
    movements: DataFrame
    cargo: DataFrame

    def where(self, condition: Column) -> FleetData:
        return FleetData(*(df.where(condition) for df in self))
