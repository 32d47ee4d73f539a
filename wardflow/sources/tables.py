"""Source tables with declared schemas, read from Parquet or CSV.

A table is ``<tables_path>/<name>.parquet`` or ``<tables_path>/<name>.csv``.
Filters are applied to the raw columns before any cast so that they reach the
Parquet scan as pushed filters; only the requested columns are read.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType, _parse_datatype_string

from ..functions.timecols import SITE_TZ, instant_of_text

SCHEMAS: dict[str, str] = {
    "patient": (
        "patient_id bigint, race_category string, ethnicity_category string, "
        "sex_category string, language_name string, death_dttm timestamp"
    ),
    "hospitalization": (
        "patient_id bigint, hospitalization_id bigint, admission_dttm timestamp, "
        "discharge_dttm timestamp, age_at_admission int, discharge_category string"
    ),
    "adt": (
        "hospitalization_id bigint, hospital_id string, in_dttm timestamp, out_dttm timestamp, "
        "location_category string, location_name string"
    ),
    "vitals": "hospitalization_id bigint, recorded_dttm timestamp, vital_category string, vital_value double",
    "labs": (
        "hospitalization_id bigint, lab_order_dttm timestamp, lab_result_dttm timestamp, "
        "lab_category string, lab_value string, lab_value_numeric double"
    ),
    "medication_admin_continuous": (
        "hospitalization_id bigint, admin_dttm timestamp, med_name string, med_category string, "
        "med_dose double, med_dose_unit string"
    ),
    "respiratory_support": (
        "hospitalization_id bigint, recorded_dttm timestamp, device_name string, device_category string, "
        "mode_name string, mode_category string, tracheostomy int, fio2_set double, lpm_set double, "
        "resp_rate_set double, peep_set double, resp_rate_obs double, tidal_volume_set double, "
        "pressure_control_set double, pressure_support_set double, peak_inspiratory_pressure_set double"
    ),
    "patient_assessments": (
        "hospitalization_id bigint, recorded_dttm timestamp, assessment_category string, numerical_value double"
    ),
    "crrt_therapy": "hospitalization_id bigint, recorded_dttm timestamp, crrt_mode_category string",
}

# Tables that the pipeline cannot run without; the others are optional.
OPTIONAL_TABLES = {"crrt_therapy"}


def schema_of(name: str) -> StructType:
    return _parse_datatype_string(SCHEMAS[name])


def _exists(path: str) -> bool:
    """Existence on the session's file system (local paths, HDFS, object stores)."""
    spark = SparkSession.getActiveSession()
    if spark is None:
        return os.path.exists(path)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def _locate(tables_path: str, name: str) -> tuple[str, str]:
    for fmt in ("parquet", "csv"):
        path = os.path.join(tables_path, f"{name}.{fmt}")
        if _exists(path):
            return path, fmt
    raise FileNotFoundError(f"table {name!r}: no {name}.parquet or {name}.csv under {tables_path}")


def table_exists(tables_path: str, name: str) -> bool:
    try:
        _locate(tables_path, name)
        return True
    except FileNotFoundError:
        return False


def read_table(
    spark: SparkSession,
    tables_path: str,
    name: str,
    columns: Iterable[str] | None = None,
    filters: Mapping[str, object] | None = None,
    limit: int | None = None,
    fmt: str | None = None,
    tz: str = SITE_TZ,
) -> DataFrame:
    """Read one source table with its declared schema.

    Times in CSV files that carry no zone are wall time in the site's zone ``tz``.

    ``filters`` maps a column to a value (equality) or a list (membership);
    all filters must hold and a null never matches.  A missing file, a file in
    another format or a missing required column raises an error.
    """
    if name not in SCHEMAS:
        raise KeyError(f"unknown table {name!r}")
    schema = schema_of(name)
    if fmt not in (None, "parquet", "csv"):
        raise ValueError(f"unsupported format {fmt!r}: tables are Parquet or CSV")
    if fmt is None:
        path, fmt = _locate(tables_path, name)
    else:
        path = os.path.join(tables_path, f"{name}.{fmt}")
        if not _exists(path):
            raise FileNotFoundError(path)
    if fmt == "parquet":
        raw = spark.read.parquet(path)
    elif fmt == "csv":
        raw = read_text_table(spark, path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    wanted = list(columns) if columns is not None else [f.name for f in schema.fields]
    missing = [c for c in wanted if c not in raw.columns]
    if missing:
        raise ValueError(f"table {name!r} lacks required columns {missing}")
    types = {f.name: f.dataType for f in schema.fields}
    df = raw
    for col, value in (filters or {}).items():
        typed = _typed(F.col(col), types[col], tz) if fmt == "csv" else F.col(col)
        if isinstance(value, (list, tuple, set, frozenset)):
            vals = [v for v in value if v is not None]
            df = df.where(typed.isin(vals)) if vals else df.where(F.lit(False))
        elif value is None:
            df = df.where(F.lit(False))
        else:
            df = df.where(typed == F.lit(value))
    df = df.select(*[(_typed(F.col(c), types[c], tz) if fmt == "csv" else F.col(c).cast(types[c])).alias(c) for c in wanted])
    if limit is not None:
        df = df.limit(int(limit))
    return df


def _typed(text: Column, dtype: DataType, tz: str) -> Column:
    """A column of text in its declared type; what can't be read is null."""
    if dtype.simpleString() == "timestamp":
        return instant_of_text(text, tz)
    return text if dtype.simpleString() == "string" else F.trim(text).try_cast(dtype)


#: Quoted CSV that keeps every text as it is, with its blanks, quotes and line breaks.
EXACT_CSV = {
    "header": True, "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def read_text_table(spark: SparkSession, path: str, null_text: str = "", line_breaks: bool = False) -> DataFrame:
    """A CSV file or folder with a header, all columns as text.

    ``line_breaks`` allows them inside quoted fields; each file is then read by one task.
    """
    return spark.read.options(**EXACT_CSV, nullValue=null_text, multiLine=line_breaks).csv(path)


def write_text_table(df: DataFrame, path: str, null_text: str = "") -> None:
    """Write a table as CSV files that :func:`read_text_table` reads back unchanged."""
    df.write.options(**EXACT_CSV, quoteAll=True, nullValue=null_text, emptyValue="").csv(path)


def import_extract(
    spark: SparkSession, path: str, schema: str, times: Mapping[str, str] | None = None, tz: str = SITE_TZ, null_text: str = ""
) -> DataFrame:
    """Read a site's CSV extract into a typed table.

    ``schema`` declares the columns to return.  ``times`` maps a time column to the text
    column that it is read from, which may be returned too.  Times without a zone are the
    site's wall time (see :func:`instant_of_text`).  Rows keep their repeats; text that
    can't be read in a column's type gives null.
    """
    raw = read_text_table(spark, path, null_text, line_breaks=True)
    fields, source = _parse_datatype_string(schema).fields, dict(times or {})
    missing = [f.name for f in fields if source.get(f.name, f.name) not in raw.columns]
    if missing:
        raise ValueError(f"the extract lacks columns for {missing}")
    return raw.select(*[_typed(F.col(source.get(f.name, f.name)), f.dataType, tz).alias(f.name) for f in fields])


def load_tables(spark: SparkSession, tables_path: str, names: Iterable[str] | None = None) -> dict[str, DataFrame]:
    """All source tables as a dict; optional tables that are absent map to None."""
    out: dict[str, DataFrame] = {}
    for name in names or SCHEMAS:
        if name in OPTIONAL_TABLES and not table_exists(tables_path, name):
            out[name] = None
        else:
            out[name] = read_table(spark, tables_path, name)
    return out
