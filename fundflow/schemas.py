"""Schemas for the published files and the tables built from them.

Column names follow the published headers:

- ``cnpj_fundo`` tax id, ``dt_comptc`` report date as a string, ``vl_quota`` share price,
  ``vl_patrim_liq`` net assets, ``captc_dia`` subscriptions, ``resg_dia`` redemptions, ``nr_cotst`` shareholder count;
- ``co_prd`` fund key, ``dt_ref`` report date, ``pc_resg`` redemption ratio;
- ``denom_social`` fund name, ``sit`` status, ``admin`` administrator, ``classe`` fund class;
- ``dt_modificacao`` file modification time, ``dt_captura`` capture time.

``seq`` records the arrival order of lines. DataFrames are unordered, and several rules depend on which
line arrived last.
"""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_TEXT = StringType()
_AMOUNT = DoubleType()
_ID = LongType()
_DATE = DateType()
_TIMESTAMP = TimestampNTZType()


def _schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_MEASURE_FIELDS = dict(
    vl_quota=_AMOUNT,
    vl_patrim_liq=_AMOUNT,
    captc_dia=_AMOUNT,
    resg_dia=_AMOUNT,
    nr_cotst=IntegerType(),
)
_REPORT_FIELDS = dict(cnpj_fundo=_TEXT, dt_comptc=_TEXT, **_MEASURE_FIELDS)
_REGISTER_FIELDS = dict(
    cnpj_fundo=_TEXT,
    denom_social=_TEXT,
    sit=_TEXT,
    admin=_TEXT,
    classe=_TEXT,
    dt_reg=_TEXT,
)

REPORT_FILE_SCHEMA = _schema(**_REPORT_FIELDS)
NUMBERED_REPORT_FILE_SCHEMA = _schema(seq=_ID, **_REPORT_FIELDS)
REGISTER_FILE_SCHEMA = _schema(**_REGISTER_FIELDS)
EXPORT_FILE_SCHEMA = _schema(
    co_prd=_TEXT, dt_ref=_TEXT, **_REPORT_FIELDS, pc_resg=_AMOUNT
)

FACTS_SCHEMA = _schema(
    co_prd=_TEXT, dt_ref=_DATE, cnpj_fundo=_TEXT, **_MEASURE_FIELDS, pc_resg=_AMOUNT
)
MANIFEST_SCHEMA = _schema(url=_TEXT, dt_modificacao=_TIMESTAMP, dt_captura=_TIMESTAMP)
RUN_LOG_SCHEMA = _schema(
    run_id=_TEXT,
    step_no=IntegerType(),
    step_name=_TEXT,
    rows_in=LongType(),
    rows_out=LongType(),
    rows_stored=LongType(),
    status=_TEXT,
    captured_at=_TIMESTAMP,
    first_date=_DATE,
    run_by=_TEXT,
    finished_at=TimestampType(),
)

REPORT_KEY = ["co_prd", "dt_ref"]
# The two amounts used to compute the redemption ratio.
RATIO_INPUT_COLUMNS = ["vl_patrim_liq", "resg_dia"]

TABLE_SCHEMAS = {
    "daily_reports": _schema(seq=_ID, file_name=_TEXT, **_REPORT_FIELDS),
    "captured_reports": _schema(
        seq=_ID, captured_at=_TIMESTAMP, file_name=_TEXT, **_REPORT_FIELDS
    ),
    "stored_facts": FACTS_SCHEMA,
    "report_files": _schema(
        file_id=_ID, folder=_TEXT, file_name=_TEXT, content=BinaryType()
    ),
    "fund_register": _schema(
        seq=_ID, file_name=_TEXT, snapshot_date=_DATE, **_REGISTER_FIELDS
    ),
    "product_registry": _schema(product_id=_ID, co_prd=_TEXT, product_name=_TEXT),
    "listing_pages": _schema(
        page_id=_ID, page_url=_TEXT, fetched_at=_TIMESTAMP, html=_TEXT
    ),
    "file_manifest": MANIFEST_SCHEMA,
    "mirror_manifest": MANIFEST_SCHEMA,
    "landed_files": _schema(file_name=_TEXT, landed_at=_TIMESTAMP),
    "bank_holidays": _schema(holiday=_DATE),
}
