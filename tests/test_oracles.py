"""Queries against their reference SQL, run by DuckDB over the same Parquet files."""

from __future__ import annotations

import datetime
import os

import duckdb
import pandas as pd
import pytest

from wardflow.plans import analysis, core

CASES = [
    (core.load_source_tables, core.VITALS_SUBSET_SQL),
    (core.bound_vitals, core.BOUNDED_VITALS_SQL),
    (core.site_local_time, core.SITE_LOCAL_VITALS_SQL),
    (core.adult_admissions, core.ADULT_ADMISSIONS_SQL),
    (core.stitch_stays, core.STITCHED_STAYS_SQL),
    (core.infusion_runs, core.PARALYTIC_RUNS_SQL),
    (analysis.unit_audit, analysis.UNIT_VALIDITY_SQL),
]
TABLES = ["patient", "hospitalization", "adt", "vitals", "labs", "medication_admin_continuous", "respiratory_support"]


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if out[c].dtype == object and len(out[c].dropna()) and isinstance(out[c].dropna().iloc[0], datetime.date):
            out[c] = pd.to_datetime(out[c])
        if isinstance(out[c].dtype, pd.DatetimeTZDtype):
            out[c] = out[c].dt.tz_convert("UTC").dt.tz_localize(None)
        if out[c].dtype.kind == "M":
            out[c] = out[c].astype("datetime64[us]")
        if out[c].dtype == object or str(out[c].dtype).startswith("string"):
            out[c] = out[c].astype(object).where(out[c].notna(), None).astype(str)
        elif out[c].dtype.kind in "iub":
            out[c] = out[c].astype("float64")
        elif out[c].dtype.kind == "f":
            out[c] = out[c].round(9)
    return out.sort_values(list(out.columns)).reset_index(drop=True).astype(str)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_reference_sql(spark, sf001, query, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t + '.parquet')}')")
    expected = con.execute(sql).df()
    got = query(spark, sf001)
    got_pd = got.toPandas()
    expected = expected[got.columns]
    pd.testing.assert_frame_equal(_normalise(got_pd), _normalise(expected), check_dtype=False)
