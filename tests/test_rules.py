"""Tests for reading and writing rule files and matching window averages against alert rules."""

import pytest

from hallwatch.operators.matching import RuleMatcher
from hallwatch.sources.rule_files import (
    RULE_COLUMNS,
    parse_rule_lines,
    read_rule_file,
    write_rule_file,
)
from hallwatch.sources.tables import SCHEMAS
from tests.comparing import get_query_plan, collect_sorted
from tests.sites import BASIC_RULES, NAN, UNBOUNDED, RULE_HEADER, at, frame

EDGE_CASE_RULES = [
    (5, UNBOUNDED, UNBOUNDED, 40, UNBOUNDED, 201, "a minimum alone"),
    (6, UNBOUNDED, 60, UNBOUNDED, UNBOUNDED, 202, "a maximum alone"),
    (7, UNBOUNDED, UNBOUNDED, UNBOUNDED, UNBOUNDED, 203, "no bounds"),
    (8, 50, 50, UNBOUNDED, UNBOUNDED, 204, "one point"),
    (9, None, 40, UNBOUNDED, UNBOUNDED, 205, "a null bound"),
    (10, 60, 40, UNBOUNDED, UNBOUNDED, 206, "inverted"),
]
EXPECTED_ALERT_CODES = [
    (30.0, 40.0, [101, 103, 202, 203]),
    (40.0, 60.0, [102, 104, 201, 202, 203]),
    (30.1, 40.1, [202, 203]),
    (39.9, 59.9, [202, 203]),
    (None, 39.0, [101, 202, 203]),
    (NAN, 50.0, [201, 202, 203, 204]),
    (35.0, None, [203]),
    (35.0, NAN, [203]),
    (-300.0, 0.0, [101, 103, 202, 203]),
    (300.0, 100.0, [102, 104, 201, 203]),
    (300.1, 100.1, [201, 203]),
    (-300.1, -0.1, [202, 203]),
    (-999.0, 50.0, [202, 203, 204]),
]


def create_rule_book(spark, rules):
    return RuleMatcher(frame(spark, rules, SCHEMAS["alert_rules"]))


def windows(spark, averages):
    rows = [
        (at(i), at(i + 60), t_avg, h_avg)
        for i, (t_avg, h_avg, *_) in enumerate(averages)
    ]
    return frame(
        spark,
        rows,
        "window_start TIMESTAMP, window_end TIMESTAMP, t_avg DOUBLE, h_avg DOUBLE",
    )


def test_rule_ranges_are_inclusive_and_either_end_may_be_unbounded(session):
    alerts_df = create_rule_book(session, BASIC_RULES + EDGE_CASE_RULES).alerts(
        windows(session, EXPECTED_ALERT_CODES)
    )
    expected = [
        (at(i), str(code))
        for i, (*_, codes) in enumerate(EXPECTED_ALERT_CODES)
        for code in codes
    ]
    assert collect_sorted(alerts_df.select("window_start", "code")) == expected


def test_duplicate_rule_duplicates_alert_but_not_code(session):
    matcher = create_rule_book(session, BASIC_RULES * 2)
    hot_window_df = windows(session, [(41.0, 50.0)])
    assert (
        matcher.alerts(hot_window_df).count(),
        matcher.with_code(hot_window_df).count(),
    ) == (2, 1)


def test_rules_are_broadcast_only_within_size_threshold(spark, tight):
    plans = [
        get_query_plan(
            create_rule_book(session, BASIC_RULES).alerts(
                windows(session, EXPECTED_ALERT_CODES)
            )
        )
        for session in (spark, tight)
    ]
    assert ["Broadcast" in plan for plan in plans] == [True, False]


def test_rule_file_round_trip(spark, tmp_path):
    messages = [
        'a, "b"',
        " padded ",
        "two\nlines",
        "back\\slash",
        "schwül",
        "x" * 30_000,
        "",
        None,
    ]
    rows = [
        (None, None, 1, UNBOUNDED, 2, code, message)
        for code, message in enumerate(messages)
    ]
    rules_df = frame(spark, rows + BASIC_RULES, SCHEMAS["alert_rules"])
    assert collect_sorted(
        read_rule_file(spark, write_rule_file(rules_df, f"{tmp_path}/rules"))
    ) == collect_sorted(rules_df)


def test_hand_edited_rule_file_accepts_decimals_and_crlf_line_endings(spark, tmp_path):
    (tmp_path / "rules.csv").write_bytes(
        f'{RULE_HEADER}\r\n1,0,40.5,-999,-999,,"The air\'s dry"\r\n'.encode()
    )
    assert collect_sorted(read_rule_file(spark, f"{tmp_path}/rules.csv")) == [
        (1, 0, 40.5, UNBOUNDED, UNBOUNDED, None, "The air's dry")
    ]


@pytest.mark.parametrize(
    "text", [f"{RULE_HEADER}\n1,0,forty,1,2,3,x\n", "a,b,c,d,e,f,g\n1,0,40,1,2,3,x\n"]
)
def test_malformed_live_rule_file_raises(spark, tmp_path, text):
    (tmp_path / "rules.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_rule_file(spark, f"{tmp_path}/rules.csv").collect()


def test_proposed_rule_lines_are_validated_individually(spark):
    long_message = 'say ""hi"", ' * 20_000
    valid_lines = {
        '1,-999,040,,-0,7,"a, ""b"""\r': (1, UNBOUNDED, 40, None, 0, 7, 'a, "b"'),
        ',,,,,,""': (None,) * 7,
        f'{"9" * 18},,,,,,"{long_message}"': (
            10**18 - 1,
            *[None] * 5,
            long_message.replace('""', '"'),
        ),
    }
    invalid_lines = [
        RULE_HEADER,
        "9" * 19 + ",,,,,,",
        "+1,,,,,,",
        " 1,,,,,,",
        "١,,,,,,",
        ",,,,,",
        ",,,,,,a,b",
        ',,,,,,a"b',
    ]
    raw_lines = ["skipped as the header", *valid_lines, *invalid_lines, None, "", "\r"]
    lines_df = frame(
        spark,
        [(1, *line) for line in enumerate(raw_lines, 1)],
        SCHEMAS["rule_file_lines"],
    )
    parsed_rows = collect_sorted(
        parse_rule_lines(lines_df).select("line_no", "accepted", *RULE_COLUMNS)
    )
    expected = [(True, *fields) for fields in valid_lines.values()] + [
        (False, *[None] * 7)
    ] * len(invalid_lines)
    assert [row[1:] for row in parsed_rows] == expected
