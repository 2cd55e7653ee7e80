"""Synthetic steel shop data that covers data quality edge cases.

Values are drawn from short lists, so ties, duplicates and boundary timestamps are common. One heat
is a hot key that holds a third of every log table. The malformed CSV lines are also synthetic.
"""

from datetime import datetime
from random import Random

from pyspark.sql.types import StructField

from heatfeat.schemas import (
    CSV_COLUMN_NAMES,
    DECLARED_TABLES,
    MODES,
    TEXT,
    TIME,
    WHOLE,
    DeclaredTable,
)
from tests.tables import SCHEMAS, at, to_line_rows

HOT_HEAT = 511000
HEATS = [-7, -6, *range(14), 511135, 511136, 2**53 + 1, 2**63 - 1]

TABLE_SIZES = {
    "plavki": 46,
    "chugun": 36,
    "chronom": 420,
    "sip": 420,
    "lom": 90,
    "gas": 900,
    "produv": 600,
    "target_train": 26,
    "sample_submission": 18,
}

CHOICES = {
    "dataset": MODES,
    "nop": [
        *["Продувка"] * 8,
        *("продувка", "Продувка ", "Нагрев лома", "Полусухое торкрет.", "Слив шлака"),
        *(
            "Наведение гарнисажа",
            "Обрыв горловины",
            "Замер положения фурм",
            "Отсутствие чугуна",
        ),
        *(
            "Отсутствие O2",
            "Отсутствие О2",
            "Неиспр. крана",
            "Неиспр крана",
            "Ожидание пробы",
        ),
        *(" Ожидание", 'Пауза, "долгая" 100%'),
    ],
    "nmsyp": [
        "Уголь ТО",
        "Уголь TO",
        "ФЛЮМАГ",
        "изв_ЦОИ",
        "изв-ЦОИ",
        "Флюс ФОМИ",
        "Ａ",
        "😀",
    ],
    "tst": [1600.0, 1620.0, 1639.5, 1655.0, 0.0],
    "c": [0.03, 0.05, 0.07, 0.5],
    "ras": [0.0, 0.0, 800.0, 812.5, -1.0],
    "ar": [0.1],
    "v": [200_000.0, 200_010.0, 200_020.0],
}
NUMBERS = [0.0, -0.0, 0.1, 0.2, 0.3, 7.0, 250.5, -12.25, 1e6]
TEXTS = ["Ст3", "ст3", "Ст3 ", "CT3", "it's", "a\\b", "", "Ａ", "😀", "Д" * 3000]

EDGE_CASE_FIELDS = [
    *(
        "",
        " ",
        "NA",
        " n/a ",
        "None",
        '"null"',
        ".",
        "NaN",
        "inf",
        "-Infinity",
        "1d",
        "0x1p3",
    ),
    *(
        '"1,5"',
        "1,5",
        "7.0",
        " 7 ",
        "+7.",
        ".5",
        "7.5",
        "1.5e1",
        "1e400",
        "1e-400",
        "1_0",
        "\t7",
    ),
    *(
        "9223372036854775808",
        "-9223372036854775808",
        "9007199254740993.0",
        "１２",
        "e5",
        "--1",
    ),
    *(
        "2023-02-30 00:00:00",
        "2023-03-26",
        "2023-03-26T02:30:00",
        " 2023-03-26 02:30:00.5 ",
    ),
    *("2023-03-26 24:00:00", "2023-03-26 02:30:00.1234567", "2023-03-26 02:30:00Z"),
    *('"open', 'in"side', '"a"b', '" a, ""b"" "', ' "a"', "текст"),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table in a data directory."""
    rng = Random(seed)
    tables = {
        table: _generate_rows(rng, table, num_rows)
        for table, num_rows in TABLE_SIZES.items()
    }
    lines = to_line_rows(generate_edge_case_files(seed))
    headerless_line = {
        "file_path": "raw/d4/lom_test.csv",
        "line_no": 2,
        "line_text": "1,1,x,1",
    }
    tables["csv_lines"] = rng.sample([*lines, headerless_line], len(lines) + 1)
    target_table = DeclaredTable("target_train", "train")
    runs = {f"runs/{name}.csv": _generate_csv_lines(rng, target_table) for name in "ab"}
    runs |= {
        "runs/bare.csv": ["NPLV,TST,C"],
        "runs/index.csv": [",NPLV,TST,C", "0,1,1,1"],
    }
    return tables | {
        "submission_lines": to_line_rows(runs | {"runs/a.log": ["NPLV,TST,C", "1,1,1"]})
    }


def generate_edge_case_files(seed: int) -> dict[str, list[str]]:
    """Generate two CSV deliveries of every table, plus some files that cannot be loaded."""
    rng = Random(-seed)
    files = {
        f"raw/{delivery}/{table.name}.csv": _generate_csv_lines(rng, table)
        for delivery in ("d1", "d2")
        for table in DECLARED_TABLES
    }
    return files | {
        "lom_train.csv": ['"nplv",Vdl,NML,"VES"', "5,2,x,1.5"],
        "raw/d3/gas_test.csv": files["raw/d1/gas_test.csv"][:1],
        "raw/d3/lom_train.csv": ["NPLV,VDL,NML,NML", "1,1,x,1"],
        "raw/d3/lom_test.csv": ["NPLV,VDL,NML,VES,MORE", "1,1,x,1,1"],
        "raw/d3/produv_test.csv": ["", "NPLV,SEC,RAS,POL", "1,,1,1"],
        "raw/d3/target_train.csv": ['NPLV,TST,"C', "1,1,1"],
        "raw/d3/sample_submission.csv": ["NPLV, TST,C", "1,1,1"],
        "raw/d3/Lom_train.csv": ["NPLV,VDL,NML,VES", "1,1,x,1", ""],
        "raw/d3/old_gas_train.csv": files["raw/d1/gas_train.csv"][:3],
        "raw/d3/lom_train.CSV": ["NPLV,VDL,NML,VES", "1,1,x,1"],
        "raw/d3/notes.txt": ["a note", "of two lines"],
    }


def _generate_rows(rng: Random, table: str, num_rows: int) -> list[dict]:
    hot_key_fraction = 1 / 3 if num_rows > 50 else 1 / 6
    rows = [
        {field.name: _generate_value(rng, field) for field in SCHEMAS[table]}
        for _ in range(num_rows)
    ]
    for row in rows:
        row["nplv"] = HOT_HEAT if rng.random() < hot_key_fraction else rng.choice(HEATS)
    rows += rng.choices(rows, k=num_rows // 10)
    return rng.sample(rows, len(rows))


def _generate_value(rng: Random, field: StructField) -> object:
    if field.nullable and rng.random() < 0.07:
        return None
    if field.dataType == TIME:
        return _generate_timestamp(rng, late=field.name.endswith("_kon"))
    if field.dataType == WHOLE:
        return rng.randrange(3)
    return rng.choice(
        CHOICES.get(field.name, TEXTS if field.dataType == TEXT else NUMBERS)
    )


def _generate_timestamp(rng: Random, late: bool) -> datetime:
    if rng.random() < 0.04:
        return rng.choice([at(-86_400 * 400), datetime(2023, 3, 27), at(86_400 * 3)])
    step = rng.randrange(15, 45) if late else rng.randrange(40)
    return at(30 * step + rng.choice([0, 0, 0, 0, 0.5, 1.5, 1e-6, -1e-6]))


def _generate_csv_lines(rng: Random, table: DeclaredTable) -> list[str]:
    columns = rng.sample(table.schema.names, len(table.schema))
    lines = [",".join(CSV_COLUMN_NAMES.get(name, name).upper() for name in columns)]
    for row in _generate_rows(rng, table.entity, TABLE_SIZES[table.entity] // 5 + 4):
        row["nplv"] = rng.choice([row["nplv"], 20, 21]) if row["nplv"] != 3 else 22
        fields = [_format_csv_field(row[name]) for name in columns]
        while rng.random() < 0.25:
            fields[rng.randrange(len(fields))] = rng.choice(EDGE_CASE_FIELDS)
        line = ",".join(fields)
        lines.append(
            rng.choices([line, line[:9], "", " ", lines[0]], [40, 1, 1, 1, 1])[0]
        )
    return lines


def _format_csv_field(value: object) -> str:
    text = "" if value is None else str(value)
    return '"' + text.replace('"', '""') + '"' if set(text) & set(',"') else text
