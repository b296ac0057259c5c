"""Every job with oracle SQL returns exactly what the SQL states, on the
small tables and on the tables with nulls and repeated rows and keys."""

import os

import pytest

import compare
from lampworks.plans import oracle

NAMES = sorted(oracle.load_all())


def _dirs(root):
    out = [os.path.join(root, "sf0.001")]
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_oracle_sql(spark, data_root, name):
    for data_dir in _dirs(data_root):
        got = compare.spark_rows(compare.job(name)(spark, data_dir))
        want = compare.duck_rows(oracle.load(name), data_dir)
        assert compare.diff(got, want) == "", f"{name} on {data_dir}"
