"""Each job that has reference SQL returns the same rows as that SQL run by DuckDB over the same
tables (scaled tables and the table copy with nulls, repeats and repeated keys)."""

import pytest

from tremorflow.plans import analytics, analytics_sql, enrich, enrich_sql, feed, feed_sql, store, store_sql

from . import oracle

MODULES = [(feed_sql, feed), (analytics_sql, analytics), (store_sql, store), (enrich_sql, enrich)]
PAIRS = [(sqlmod, mod, c[:-4].lower()) for sqlmod, mod in MODULES
         for c in dir(sqlmod) if c.endswith("_SQL")]


@pytest.mark.parametrize("sqlmod,mod,name", PAIRS, ids=[p[2] for p in PAIRS])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, folder, sqlmod, mod, name):
    d = f"{data_root}/{folder}"
    df = getattr(mod, name)(spark, d)
    got = oracle.spark_rows(df)
    want = oracle.duck_rows(oracle.duck(d), getattr(sqlmod, name.upper() + "_SQL"), df.columns)
    assert got == want, oracle.diff(got, want)
