"""Table schemas for a converter shop and constants shared by all jobs.

A *heat* is one steelmaking batch, identified by its number, ``nplv``, and its ``dataset``:
``train`` heats have laboratory results, ``test`` heats are to be predicted.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

HEAT_COLUMNS = ("dataset", "nplv")

# The same columns ordered as a sort key for logs. Spark sorts fastest when the leading column has
# high cardinality, which ``dataset`` does not.
HEAT_KEY = ("nplv", "dataset")

MODES = ("train", "test")

# Endpoint temperature in degrees Celsius and endpoint carbon content in percent.
LABELS = ("tst", "c")

# Heats excluded from both training and prediction.
EXCLUDED_HEATS = (511135,)

# The table that lists the heats of each mode.
TARGET_TABLES = {"train": "target_train", "test": "sample_submission"}

WHOLE = LongType()
NUMBER = DoubleType()
TEXT = StringType()
TIME = TimestampNTZType()


def _build_schema(
    optional: tuple[str, ...] = (), **column_types: DataType
) -> StructType:
    """Build a schema in which only timestamps and the ``optional`` columns are nullable."""
    return StructType(
        [
            StructField(name, dtype, dtype == TIME or name in optional)
            for name, dtype in column_types.items()
        ]
    )


def _numeric_types(*column_names: str) -> dict[str, DataType]:
    return dict.fromkeys(column_names, NUMBER)


ENTITY_SCHEMAS = {
    # Heat records: start and end, steel grade, casting route, wear of lining and lance.
    "plavki": _build_schema(
        nplv=WHOLE,
        plavka_vr_nach=TIME,
        plavka_vr_kon=TIME,
        plavka_nmz=TEXT,
        plavka_napr_zad=TEXT,
        plavka_stfut=NUMBER,
        plavka_tipe_fur=TEXT,
        plavka_st_furm=NUMBER,
        plavka_tipe_gol=TEXT,
        plavka_st_gol=NUMBER,
    ),
    # Hot metal charge: mass, temperature, chemistry and analysis time.
    "chugun": _build_schema(
        nplv=WHOLE,
        **_numeric_types("ves", "t", "si", "mn", "s", "p", "cr", "ni", "cu", "v", "ti"),
        data_zamera=TIME,
    ),
    # Operation log: export number, class and name, start and end, oxygen used.
    "chronom": _build_schema(
        a=WHOLE,
        nplv=WHOLE,
        type_oper=TEXT,
        nop=TEXT,
        vr_nach=TIME,
        vr_kon=TIME,
        o2=NUMBER,
        optional=("o2",),
    ),
    # Bulk additions: material code and name, weight, time of addition.
    "sip": _build_schema(
        nplv=WHOLE, vdsyp=WHOLE, nmsyp=TEXT, vssyp=NUMBER, dat_otd=TIME
    ),
    # Scrap loads: code, name and weight.
    "lom": _build_schema(nplv=WHOLE, vdl=WHOLE, nml=TEXT, ves=NUMBER),
    # Off-gas samples: flow, temperature, composition, lance water and oxygen pressure.
    "gas": _build_schema(
        nplv=WHOLE,
        gas_time=TIME,
        **_numeric_types("v", "t", "o2", "n2", "h2", "co2", "co", "ar"),
        **_numeric_types("t_furmy_1", "t_furmy_2", "o2_pressure"),
    ),
    # Lance readings: oxygen flow per minute and lance height.
    "produv": _build_schema(nplv=WHOLE, sec=TIME, ras=NUMBER, pol=NUMBER),
    # Laboratory results of the train heats.
    "target_train": _build_schema(
        nplv=WHOLE, **_numeric_types(*LABELS), optional=LABELS
    ),
    # The test heats to predict; their labels are placeholders.
    "sample_submission": _build_schema(nplv=WHOLE, **_numeric_types(*LABELS)),
}

# Event-time column of each timestamped log: the time at which a row's data became available.
EVENT_TIME_COLUMNS = {
    "chronom": "vr_kon",
    "sip": "dat_otd",
    "gas": "gas_time",
    "produv": "sec",
}

# Maps column names to their CSV header names where the two differ.
CSV_COLUMN_NAMES = {
    "gas_time": "Time",
    "t_furmy_1": "T фурмы 1",
    "t_furmy_2": "T фурмы 2",
}

# Text files, one row per line; ``line_no`` is 1-based.
LINES_SCHEMA = _build_schema(file_path=TEXT, line_no=WHOLE, line_text=TEXT)

# Lines that could not be loaded.
REJECTED_LINES_SCHEMA = _build_schema(
    file_path=TEXT,
    line_no=WHOLE,
    reason=TEXT,
    bad_column=TEXT,
    line_text=TEXT,
    optional=("bad_column",),
)


@dataclass(frozen=True)
class DeclaredTable:
    """A logical table for one entity in one dataset, such as ``gas_train``."""

    entity: str
    dataset: str

    @property
    def name(self) -> str:
        return (
            self.entity if is_target(self.entity) else f"{self.entity}_{self.dataset}"
        )

    @property
    def schema(self) -> StructType:
        return ENTITY_SCHEMAS[self.entity]


def is_target(entity: str) -> bool:
    """Return whether the entity is a target table, which lists the heats of a single dataset."""
    return entity in TARGET_TABLES.values()


def get_stored_schema(entity: str) -> StructType:
    """Return an entity's schema in a data directory, where train and test rows share one table."""
    if is_target(entity):
        return ENTITY_SCHEMAS[entity]
    return StructType([*ENTITY_SCHEMAS[entity], StructField("dataset", TEXT, False)])


def check_mode(mode: str) -> str:
    """Return the mode, or raise ``ValueError`` if it is neither ``train`` nor ``test``."""
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}; choose one of {MODES}")
    return mode


class SchemaError(ValueError):
    """Raised when a table's columns or values violate its declared schema."""


def check_columns(
    table_name: str, actual_schema: StructType, expected_schema: StructType
) -> None:
    """Raise :class:`SchemaError` if an expected column is missing or has the wrong type."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual_schema
    }
    mismatches = [
        f"{field.name} is {actual_types.get(field.name.lower(), 'missing')}, not {expected_type}"
        for field in expected_schema
        if actual_types.get(field.name.lower())
        != (expected_type := field.dataType.simpleString())
    ]
    if mismatches:
        raise SchemaError(f"{table_name}: {'; '.join(mismatches)}")


DECLARED_TABLES = tuple(
    DeclaredTable(entity, mode)
    for entity in ENTITY_SCHEMAS
    for mode in MODES
    if not is_target(entity) or entity == TARGET_TABLES[mode]
)


def get_entity_tables(entity: str) -> list[DeclaredTable]:
    """Return the declared tables for an entity."""
    return [table for table in DECLARED_TABLES if table.entity == entity]
