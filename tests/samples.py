"""Synthetic test inputs, small enough to calculate the expected results by hand."""

import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from fundflow.storage.facts import FactTable

ONE = "11111111000111"
TWO = "02222222000122"
THREE = "33333333000133"

HEADER = "CNPJ_FUNDO;DT_COMPTC;VL_PATRIM_LIQ;RESG_DIA;N\n"

JANUARY_CSV = HEADER + """\
11.111.111/0001-11;2020-01-30;1000;10;1
11.111.111/0001-11;2020-01-31;2000;100;2
11.111.111/0001-11;2020-01-31;4000;200;3
02.222.222/0001-22;2020-01-30;0;0;4
02.222.222/0001-22;2020-01-31;0;0;5
;2020-01-30;100;1;6
;2020-01-31;100;5;7
"""

FEBRUARY_CSV = HEADER + """\
11.111.111/0001-11;2020-02-04;500;80;8
11.111.111/0001-11;2020-02-03;800;400;9
02.222.222/0001-22;2020-02-03;200;50;10
2.222.222/0001-22;2020-02-04;;20;11
02.222.222/0001-22;2020-02-05;300;30;12
33.333.333/0001-33;2020-02-03;100;0;13
33.333.333/0001-33;;50;10;14
33.333.333/0001-33;not-a-date;100;25;15
"""

REGISTER_CSV = """\
CNPJ_FUNDO;DENOM_SOCIAL;SIT;ADMIN
11.111.111/0001-11;FUNDO UM;EM FUNCIONAMENTO NORMAL;ADMIN A
02.222.222/0001-22;FUNDO AÇÕES;EM FUNCIONAMENTO NORMAL;ADMIN A
33.333.333/0001-33;FUNDO TRÊS;CANCELADA;ADMIN A
44.444.444/0001-44;FUNDO QUATRO;EM FUNCIONAMENTO NORMAL;ADMIN B
55.555.555/0001-55;FUNDO CINCO;EM FUNCIONAMENTO NORMAL;ADMIN A
55.555.555/0001-55;FUNDO CINCO;EM FUNCIONAMENTO NORMAL;ADMIN A
;FUNDO SEM ID;EM FUNCIONAMENTO NORMAL;ADMIN A
"""

DOWNLOADS = {
    "inf_diario_fi_202001.csv": JANUARY_CSV,
    "inf_diario_fi_202002.csv": FEBRUARY_CSV,
    "cadastro_fi_20200101.csv": REGISTER_CSV.replace("FUNDO", "FUNDO ANTIGO"),
    "cadastro_fi_20200228.csv": REGISTER_CSV,
}

FOLDER_URL = "http://data.example.com/daily/"

LISTING_HTML = """\
<table id="indexlist">
<tr><th></th><th>Name</th><th>Last modified</th><th>Size</th></tr>
<tr><td></td><td><a href="/">Parent Directory</a></td><td>&nbsp;</td><td>-</td></tr>
<tr><td></td><td>inf_diario_fi_201912.csv</td><td>2020-01-05 08:00 </td><td>1M</td></tr>
<tr><td></td><td>inf_diario_fi_202001.csv</td><td>2020-02-05 08:00 </td><td>1M</td></tr>
<tr><td></td><td>inf_diario_fi_202002.csv</td><td>2020-03-01 08:05 </td><td>1M</td></tr>
<tr><td></td><td>notes_202002.txt</td><td>2020-03-01 08:06 </td><td>1K</td></tr>
</table>
"""

STORED_FACT_KEYS = [
    (ONE, "2019-12-31"),
    (ONE, "2020-01-30"),
    (ONE, "2020-01-31"),
    (THREE, "2020-02-03"),
    (ONE, "2020-03-02"),
    (ONE, None),
]


def day(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def write_files(folder: Path, files: dict[str, str], encoding: str = "latin-1") -> str:
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode(encoding))
    return str(folder)


def stored_facts(spark: SparkSession, path: Path) -> str:
    """Write a fact table with rows labeled ``old 0`` to ``old 5`` in column ``n`` and return its path."""
    rows = [
        (key, date and day(date), f"old {index}")
        for index, (key, date) in enumerate(STORED_FACT_KEYS)
    ]
    return (
        FactTable(spark, str(path))
        .append(spark.createDataFrame(rows, "co_prd string, dt_ref date, n string"))
        .path
    )


def labels(spark: SparkSession, facts_path: str) -> list[str]:
    """Return the sorted row labels (column ``n``) of a fact table."""
    return sorted(row.n for row in FactTable(spark, facts_path).read().collect())


def products(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [(ONE,), (ONE,), ("99999999000199",), (None,)], "co_prd string"
    )


def pages(
    spark: SparkSession,
    *html: str | None,
    url: str = FOLDER_URL,
    fetched_at: str = "2020-03-02",
) -> DataFrame:
    rows = [
        (page_id, url, datetime.datetime.fromisoformat(fetched_at), text)
        for page_id, text in enumerate(html)
    ]
    return spark.createDataFrame(
        rows, "page_id long, page_url string, fetched_at timestamp_ntz, html string"
    )
