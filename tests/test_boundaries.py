"""Boundary-condition tests for each job, with hand-computed expected rows."""

from datetime import UTC, datetime

import pytest

from hallwatch.catalog import all_jobs
from tests.comparing import collect_sorted
from tests.sites import (
    BASIC_RULES,
    MIDNIGHT,
    NAN,
    UNBOUNDED,
    alert,
    at,
    reading,
    write_site_tables,
)

HOUR, DAY = 3_600, 86_400
PRE_EPOCH_SECONDS = (
    datetime(1969, 7, 20, 20, 17, tzinfo=UTC) - MIDNIGHT
).total_seconds()


def topic(*batches):
    """Build topic message rows, with broker timestamps one hour apart for successive payload batches."""
    timed_payloads = (
        (hour * HOUR, payload)
        for hour, payloads in enumerate(batches)
        for payload in payloads
    )
    return [
        (0, 2 * offset, at(seconds), payload)
        for offset, (seconds, payload) in enumerate(timed_payloads)
    ]


def archive(*samples):
    """Build reading rows for one sensor from (event time, temperature, arrival time) tuples."""
    return [
        (
            reading_id,
            "1",
            None if seconds is None else at(seconds),
            temperature,
            50.0,
            at(arrival_seconds),
        )
        for reading_id, (seconds, temperature, arrival_seconds) in enumerate(samples)
    ]


def room_rule_change(change_id, seconds, code):
    return (
        1,
        change_id,
        at(seconds),
        False,
        1,
        UNBOUNDED,
        UNBOUNDED,
        UNBOUNDED,
        UNBOUNDED,
        code,
        "any",
    )


# Job name -> (input tables, columns to compare, expected rows).
BOUNDARY_CASES = {
    "alert_cooldown": (
        {
            "alert_messages": topic(
                [alert("a", start) for start in (0, 0, 899.999, 900, 1000, 1799, 1800)]
            )
        },
        "window_start suppressed_count",
        [(at(0), 1), (at(900), 2), (at(1800), 0)],
    ),
    "alert_flapping": (
        {
            "alert_messages": topic(
                [alert("a", start) for start in (0, 30, 300, 600, 900.001)]
            )
        },
        "window_start raise_count first_raise",
        [(at(600), 3, at(0))],
    ),
    "alert_episodes": (
        {
            "alert_messages": topic(
                [alert("a", start) for start in (0, 60, 60, 120.001)]
            )
        },
        "episode_start episode_end window_count message_count",
        [(at(0), at(120), 2, 3), (at(120.001), at(180.001), 1, 1)],
    ),
    "alert_top_sensors": (
        {
            "alert_messages": topic([alert("a", 0)]),
            "readings": archive((0, 30.1, 0), (59.9, 30.2, 0), (60, 99.0, 0)),
        },
        "sensor_rank sensor_t_avg site_t_avg",
        [(1, 30.2, 30.2)],
    ),
    "sensor_sessions": (
        {"readings": archive((0, None, 0), (60, None, 0), (120.5, None, 0))},
        "session_start session_end outage_seconds",
        [(at(0), at(60), None), (at(120.5), at(120.5), 60.5)],
    ),
    "stuck_sensors": (
        {
            "readings": archive(
                *((seconds, 30.0 if seconds < 11 else 31.0, 0) for seconds in range(23))
            )
        },
        "stuck_from stuck_to reading_count",
        [(at(11), at(22), 12)],
    ),
    "deadband_compression": (
        {
            "readings": archive(
                (0, 30.0, 0),
                (1, 30.5, 0),
                (2, 30.5625, 0),
                (3, 30.0625, 0),
                (HOUR, 30.5, 0),
            )
        },
        "reading_id covered_count",
        [(0, 2), (2, 2), (4, 1)],
    ),
    "time_in_band": (
        {"readings": archive((0, 40.0, 0), (10, 41.0, 0), (100, 39.9, 0))},
        "code reading_count held_seconds",
        [("104", 2, 40)],
    ),
    "offset_gaps": (
        {
            "sensor_messages": [
                (0, offset, at(0), None) for offset in (126, 127, 130, 131)
            ]
        },
        "first_missing last_missing missing_count",
        [(128, 129, 2)],
    ),
    "room_alerts_as_of": (
        {
            "readings": archive((45, 35.0, 0)),
            "sensors": [("1", 1, 1, None)],
            "room_rule_changes": [
                room_rule_change(5, 0, 50),
                room_rule_change(4, 0, 40),
                room_rule_change(1, 30, 10),
                room_rule_change(9, 31, 90),
            ],
        },
        "window_start change_id code",
        [(at(0), 5, "50"), (at(30), 1, "10")],
    ),
    "late_alert_corrections": (
        {"readings": archive((5, 41.0, 40), (6, 18.0, 70), (65, 45.0, 130.001))},
        "window_start code correction timely_t_avg t_avg",
        [
            (at(-30), "103", "raise", 41, 29.5),
            (at(-30), "104", "retract", 41, 29.5),
            (at(30), "104", "raise", None, 45),
            (at(60), "104", "raise", None, 45),
        ],
    ),
    "late_data_stream": (
        {
            "sensor_messages": topic(
                [reading(1, 40, 10)],
                [reading(1, 5, 20)],
                [reading(1, 6, 60)],
                [reading(1, 99)],
            )
        },
        "window_start reading_count t_avg",
        [(at(-30), 1, 20), (at(0), 3, 30)],
    ),
    "microbatch_counts": (
        {
            "sensor_messages": topic(
                [reading(1, seconds) for seconds in range(9, 0, -1)], [None] * 3
            )
        },
        "batch_no message_count first_event last_event backlog_count",
        [(0, 5, at(5), at(9), 7), (1, 5, at(1), at(4), 2), (2, 2, None, None, 0)],
    ),
    "archive_retention": (
        {
            "readings": archive(
                (0, NAN, -1),
                (60, 1, -1),
                (None, 1, -1),
                (500, 1, -1),
                (70, 1, 0),
                (9, 1, DAY),
            ),
            "alert_messages": topic([alert("a", 0), alert("b", -30), alert(None, 480)]),
        },
        "reading_id",
        [(0,), (4,), (5,)],
    ),
    "room_incident_job": (
        {
            "sensors": [("1", 1, 1, None), ("2", None, 1, None)],
            "sensor_messages": topic(
                [
                    reading(1, 5, 20),
                    reading(1, 95, 42),
                    reading(1, 215, 43),
                    reading(1, 250, 35),
                    reading(2, 999),
                ],
                [reading(1, 5, 41), reading(1, 5, 850)],
            ),
        },
        "code incident_start incident_end window_count t_max",
        [("104", at(-30), at(150), 4, 42), ("104", at(180), at(240), 1, 43)],
    ),
}
WATERMARKED_JOBS = (
    "sensor_alert_job",
    "sensor_alert_restart",
    "alert_match_stream",
    "stream_idle_flush",
    "sensor_window_alerts",
    "window_averages_stream",
    "stream_deduped_averages",
    "late_data_stream",
)
PRE_EPOCH_CASE = (
    {
        "sensor_messages": topic(
            [reading(1, PRE_EPOCH_SECONDS, 45), reading(1, PRE_EPOCH_SECONDS + 70, 35)]
        )
    },
    "window_start t_avg",
    [(at(PRE_EPOCH_SECONDS - 30), 45), (at(PRE_EPOCH_SECONDS), 45)],
)
BOUNDARY_PARAMS = [
    *(pytest.param(name, case, id=name) for name, case in BOUNDARY_CASES.items()),
    *(
        pytest.param(name, PRE_EPOCH_CASE, id=f"{name} before 1970")
        for name in WATERMARKED_JOBS
    ),
]


@pytest.fixture(scope="module")
def results(ahead, new_session, tmp_path_factory):
    site_dirs = [tmp_path_factory.mktemp("site") for _ in BOUNDARY_PARAMS]

    def run_job(name, case):
        tables, columns, _ = case
        site = write_site_tables(site_dirs.pop(), alert_rules=BASIC_RULES, **tables)
        return collect_sorted(
            all_jobs()[name](new_session(), site).select(*columns.split())
        )

    return ahead(run_job)


@pytest.mark.parametrize(("name", "case"), BOUNDARY_PARAMS)
def test_job_returns_expected_rows_at_boundaries(request, results, name, case):
    assert results[request.node.name].result() == case[-1]
