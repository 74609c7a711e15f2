"""Tests that each command with a SQL definition matches it in values, column order and types."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from patronlens import scratch_scope
from patronlens.cli import COMMANDS
from patronlens.definitions import list_definition_names
from tests.support import assert_matches_definition
from tests.warehouses import LOAD_CUTS

COMMANDS_WITH_SQL = [name for name in COMMANDS if name in list_definition_names()]
OPTIONS = {
    name: {"load_cuts": LOAD_CUTS}
    for name in ("incremental_rfm_merge", "latest_order_merge")
}

# The edge-case dataset also exercises the large-table (non-broadcast) path, salted joins and a time zone with DST.
SESSION_CONF = {
    "sample_data": {},
    "awkward_data": {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.patronlens.hotKeyRows": "1",
        "spark.sql.session.timeZone": "America/New_York",
    },
    "empty_data": {},
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since each has many short stages that wait on query planning."""

    def run_comparison(name, source_dir, conf):
        session = spark.newSession()
        for key, value in conf.items():
            session.conf.set(key, value)
        with scratch_scope():
            assert_matches_definition(
                COMMANDS[name](session, source_dir, **OPTIONS.get(name, {})),
                source_dir,
                name,
            )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(
                run_comparison,
                case["name"],
                request.getfixturevalue(case["tables"]),
                SESSION_CONF[case["tables"]],
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", SESSION_CONF)
@pytest.mark.parametrize("name", COMMANDS_WITH_SQL)
def test_result_matches_sql_definition(comparisons, name, tables):
    comparisons[name, tables].result()
