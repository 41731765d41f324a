"""Each job with reference SQL matches its result exactly, without cross joins or row-at-a-time Python UDFs."""

import re

import pytest

from hallwatch.catalog import all_jobs, expected_sql, has_expected_sql
from tests.comparing import assert_same_rows, get_query_plan, run_sql

JOBS_WITH_EXPECTED_SQL = [name for name in all_jobs() if has_expected_sql(name)]


@pytest.fixture(scope="module")
def sites(small_site, awkward_site, empty_site):
    return {
        "small": small_site,
        "awkward": awkward_site,
        "tight": awkward_site,
        "empty": empty_site,
    }


@pytest.fixture(scope="module")
def results(ahead, new_session, sites):
    def run_job(name, case):
        result_df = all_jobs()[name](new_session(tight=case == "tight"), sites[case])
        return result_df, result_df.toArrow()

    return ahead(run_job)


@pytest.mark.parametrize("case", ["small", "awkward", "tight", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_EXPECTED_SQL)
def test_job_matches_expected_sql(request, results, sites, name, case):
    result_df, actual = results[request.node.name].result()
    assert_same_rows(actual, run_sql(sites[case], expected_sql(name)))
    plan = get_query_plan(result_df)
    assert "BatchEvalPython" not in plan
    # window_rule_pairs is the exception: its result is the cross product of windows and rules.
    expected_cross_joins = (
        {"CartesianProduct" if case == "tight" else "NestedLoopJoin"}
        if name == "window_rule_pairs"
        else set()
    )
    assert (
        set(re.findall("CartesianProduct|NestedLoopJoin", plan)) == expected_cross_joins
    )


def test_edge_case_dataset_yields_rows_for_every_job(awkward_site):
    assert [
        name
        for name in JOBS_WITH_EXPECTED_SQL
        if not len(run_sql(awkward_site, expected_sql(name)))
    ] == []
