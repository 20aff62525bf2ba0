"""A small dataset dominated by edge cases. All data is synthetic, including the malformed text.

Values are drawn from short lists, so ties, duplicates, nulls and zeros occur together in every table.
"""

import datetime
import itertools
import math
import random
from collections.abc import Iterator, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from fundflow.register.snapshots import ACTIVE_STATUS
from fundflow.schemas import TABLE_SCHEMAS

TAX_IDS = [
    "00.731.942/0001-60",
    "11.111.111/0001-11",
    "02.222.222/0001-22",
    "33.333.333/0001-33",
]
EDGE_CASE_TAX_IDS = [
    None,
    None,
    "2.222.222/0001-22",
    "11111111000111",
    "11.111.111/0001-11 ",
    "111.111.111/0001-11",
]
EDGE_CASE_TAX_IDS += ["./-", "NA", ' é;"1,\\', "#7"]
EDGE_CASE_DATES = [
    None,
    None,
    "2024-02-30",
    "0000-01-01",
    " 2024-01-05",
    "2024-01-05T10:00",
    "2024-01",
    "NULL",
]
EDGE_CASE_DATES += ["05/01/2024", "2024-1-5", "2023-11-4", "não informada"]
AMOUNTS = [None, 0.0, 0.0, -0.0, -5.0, 1.0, 2.5, 100.0, 100.0, 400.0, 0.1 + 0.2, 1e12]
KEYS = [
    "00731942000160",
    "11111111000111",
    "02222222000122",
    "2222222000122",
    "11111111000111 ",
    "x",
    None,
]
NAMES = [
    None,
    "FUNDO AÇÕES UM",
    "Fundo acoes  um",
    "UM, FUNDO AÇÕES",
    'FI "A"; B\\ ',
    "NA",
    "***",
    "STRAßE",
]
NAMES += ["strasse", "A B C D", "A B C D E", "A B C D E F", " "]
ADMINISTRATORS = ["ZORVANTE DTVM S.A."] * 3 + [
    "ZORVANTE DTVM S.A. ",
    "Outra Gestão",
    None,
]
FOLDERS = ["http://data.example.com/daily/", "https://mirror.example.org/a/b/"]
FILE_NAMES = [
    f"inf_diario_fi_{month}.csv"
    for month in (202309, 202312, 202401, 202402, 202403, 202413)
]
FILE_NAMES += [
    "inf_diario_fi_202402.CSV",
    "resumo_202402.csv",
    "ação.csv",
    "old/",
    "inf_diario_fi_202401.csv.tmp",
]
HEADERS = [
    "CNPJ_FUNDO;DT_COMPTC;VL_PATRIM_LIQ;RESG_DIA",
    "CNPJ_FUNDO;DT_COMPTC;RESG_DIA;VL_PATRIM_LIQ;NR_COTST",
    "TP_FUNDO;DT_COMPTC;CNPJ_FUNDO;VL_PATRIM_LIQ;RESG_DIA;OBS;OBS;",
    "CNPJ_FUNDO; DT_COMPTC;resg_dia",
    "",
]
FIELDS = [
    "10",
    "10",
    "20.5",
    "0",
    "0",
    "-3",
    "",
    "NA",
    "N/A",
    "NaN",
    "NULL",
    "1,5",
    " 7",
    "1e3",
    "padrão",
    '"4"',
]

_FIRST_DAY = datetime.date(2023, 12, 20)


def write_dataset(folder: Path, tables: Mapping[str, list[tuple]]) -> str:
    """Write every table of the dataset as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every table, in random order."""
    rng = random.Random(seed)
    capture_times = [_time(42), _time(43.5), _time(51), _time(74.25)]
    tables = {
        "daily_reports": _numbered(_generate_report_line(rng, 80) for _ in range(600)),
        "captured_reports": _numbered(
            (rng.choice(capture_times), *_generate_report_line(rng, 16))
            for _ in range(400)
        ),
        "stored_facts": [_generate_stored_fact(rng) for _ in range(300)],
        "report_files": _numbered(_generate_report_file(rng) for _ in range(40)),
        "fund_register": _numbered(_generate_register_rows(rng)),
        "product_registry": _numbered(_generate_product(rng) for _ in range(14)),
        "listing_pages": _numbered(_generate_listing_page(rng) for _ in range(10)),
        "file_manifest": [_generate_manifest_row(rng) for _ in range(200)],
        "landed_files": [(name, _time(0)) for name in rng.sample(FILE_NAMES, 8)],
        "bank_holidays": [
            (_date_from_offset(offset),) for offset in rng.sample(range(80), 12)
        ],
    }
    # A capture with no valid lines must still count as a capture.
    tables["captured_reports"].append((10**12, _time(45), FILE_NAMES[2], *[None] * 7))
    # Two reports dated before the first file's month, and a product key at edit distance 1 from an unregistered fund's.
    tables["daily_reports"] += [
        (10**12 + n, FILE_NAMES[1], "9", f"2023-11-2{n}", *[1.0] * 4, 1) for n in (6, 7)
    ]
    latest_snapshot = tables["fund_register"][-1][1:3]
    tables["fund_register"].append(
        (
            10**12,
            *latest_snapshot,
            "77.777",
            "FUNDO SETE",
            ACTIVE_STATUS,
            None,
            None,
            None,
        )
    )
    tables["product_registry"].append((10**12, "77787", "Sete, fundo"))
    tables["stored_facts"] += [*tables["stored_facts"][:10], (None,) * 9]
    for rows in tables.values():
        rng.shuffle(rows)
    return tables | {"mirror_manifest": [_generate_mirror_row(rng) for _ in range(160)]}


def _numbered(rows: Iterator[tuple]) -> list[tuple]:
    return [(seq, *row) for seq, row in zip(itertools.count(-20, 7), rows)]


def _date_from_offset(offset: int) -> datetime.date:
    return _FIRST_DAY + datetime.timedelta(offset)


def _time(days: float, seconds: float = 0) -> datetime.datetime:
    return datetime.datetime.combine(_FIRST_DAY, datetime.time()) + datetime.timedelta(
        days, seconds
    )


def _generate_report_line(rng: random.Random, num_days: int) -> tuple:
    report_date = _date_from_offset(rng.randrange(num_days))
    filing_date = report_date + datetime.timedelta(rng.choice([0, 0, 0, 10]))
    tax_id = rng.choice(TAX_IDS if rng.random() < 0.75 else EDGE_CASE_TAX_IDS)
    date_str = (
        report_date.isoformat() if rng.random() < 0.88 else rng.choice(EDGE_CASE_DATES)
    )
    return (
        f"inf_diario_fi_{filing_date:%Y%m}.csv",
        tax_id,
        date_str,
        *rng.choices(AMOUNTS[:-1], k=4),
        rng.choice([None, 0, 7]),
    )


def _generate_stored_fact(rng: random.Random) -> tuple:
    report_date = rng.choice(
        [
            None,
            _date_from_offset(-130),
            _date_from_offset(-100),
            _date_from_offset(200),
            *map(_date_from_offset, range(-25, 25)),
        ]
    )
    ratio = rng.choice([*AMOUNTS, math.inf, -math.inf, rng.random(), rng.random()])
    return (
        rng.choice(KEYS),
        report_date,
        rng.choice(EDGE_CASE_TAX_IDS),
        *rng.choices(AMOUNTS, k=4),
        3,
        ratio,
    )


def _generate_report_file(rng: random.Random) -> tuple:
    header = rng.choice(HEADERS)
    lines = [header]
    for _ in range(rng.choice([0, 12, 12])):
        _, tax_id, date_str, *_ = _generate_report_line(rng, 10)
        key_fields = {"CNPJ_FUNDO": tax_id or "", "DT_COMPTC": date_str or ""}
        fields = [
            key_fields.get(column, rng.choice(FIELDS)) for column in header.split(";")
        ]
        lines.append(
            ";".join(
                rng.choice(
                    [fields] * 6 + [fields[:2], [*fields, ""], [], [header], [" "]]
                )
            )
        )
    line_ending = rng.choice(["\n", "\r\n"])
    content = line_ending.join(lines) + rng.choice(["", line_ending])
    return rng.choice(["a", "b"]), rng.choice(FILE_NAMES[:7]), content.encode("latin-1")


def _generate_register_rows(rng: random.Random) -> Iterator[tuple]:
    def generate_attributes() -> tuple:
        status = rng.choice(
            [ACTIVE_STATUS] * 6 + [ACTIVE_STATUS.lower(), "CANCELADA", None]
        )
        fund_class = rng.choice(["Ações", "Ações", "Ações", "Cambial", None])
        return (
            rng.choice(NAMES),
            status,
            rng.choice(ADMINISTRATORS),
            fund_class,
            rng.choice(["007", None]),
        )

    tax_ids = [
        *TAX_IDS,
        *EDGE_CASE_TAX_IDS,
        *(f"44.444.444/0001-4{digit}" for digit in range(5)),
    ]
    base_attributes = {tax_id: generate_attributes() for tax_id in tax_ids}
    for day, tax_id in itertools.product(
        map(_date_from_offset, (5, 20, 40, 55, 70)), tax_ids
    ):
        for _ in range(rng.choice([0, 1, 1, 1, 2])):
            yield f"cadastro_fi_{day:%Y%m%d}.csv", day, tax_id, *(
                base_attributes[tax_id]
                if rng.random() < 0.85
                else generate_attributes()
            )


def _generate_product(rng: random.Random) -> tuple:
    mistyped_keys = [
        "4444444400014",
        "44444444000149",
        "444444440001400",
        "33333333000313",
        "",
    ]
    return rng.choice(KEYS + mistyped_keys), rng.choice(
        [*NAMES, "", "FUNDO AÇÕES UM", "ŝ" * 3000]
    )


def _generate_listing_page(rng: random.Random) -> tuple:
    modified_times = [
        "2024-02-05 08:00",
        "&nbsp;2024-03-01 23:59 \n",
        "2024-02-30 08:00",
        "2024-2-5 08:00",
        "-",
        "",
    ]
    column_step = rng.choice([1, -1])
    rows = [["<th>Name</th>", "<th>Last modified</th>", "<th>Size</th>"]]
    for name in rng.choices([*FILE_NAMES, "a&amp;b.csv", ""], k=25):
        link = rng.choice(["", "../", "/", "//other.example.net/", "./x/../"]) + name
        rows.append(
            [
                f"<td><a href='{link}'>{name}</a></td>",
                f"<TD>{rng.choice(modified_times)}</TD>",
                "<td>1K</td>",
            ]
        )
    table = "".join(f"<tr>{''.join(cells[::column_step])}</tr>" for cells in rows)
    page = f'<table id="news">{table}</table><table id="indexlist">{table}</table>'
    html = rng.choice(
        [page] * 5
        + [page + page, page.replace("Last modified", "Date"), "<h1>503</h1>", None]
    )
    return rng.choice(FOLDERS), rng.choice([_time(44), _time(73.9), _time(74)]), html


def _generate_manifest_row(rng: random.Random) -> tuple:
    run_times = [
        _time(10, seconds) for seconds in (0, 35_999.9, 71_999.9, 131_999.9, 191_999.8)
    ] + [_time(74), _time(140)]
    url = rng.choice([*FOLDERS, ""]) + rng.choice(FILE_NAMES)
    return (
        rng.choice([url] * 20 + [None]),
        _time(rng.choice([0, 0, 0, 3, 9])),
        rng.choice(run_times),
    )


def _generate_mirror_row(rng: random.Random) -> tuple:
    host = rng.choice(
        ["http://data.example.com"] * 3
        + [f"http://m{number}.example.org/pub" for number in range(4)]
    )
    url = (
        host
        + rng.choice(["/daily/", "/daily/", "/register/", "/Daily/"])
        + rng.choice(FILE_NAMES[3:7])
    )
    captured_at = _time(rng.randrange(0, 24, 3), rng.choice([0, 0, 0.5]))
    return (
        rng.choice([url] * 20 + [None, "a.csv"]),
        _time(rng.randrange(5)),
        captured_at,
    )
