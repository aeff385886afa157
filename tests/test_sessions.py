"""Test sessionization on small datasets with known results. All logins and commands are synthetic."""

import pytest

from auditloom.analytics import commands, sessions
from auditloom.session import MIN_SLICE_ROWS
from tests.builders import BASE_TIME, make_timestamp, make_dataframe, make_login
from tests.comparison import assert_same_rows, collect_rows

START, END = "session start", "session end"


@pytest.fixture(params=[2000, 1], ids=["whole keys", "sliced keys"], autouse=True)
def slicing(request, configure):
    configure(MIN_SLICE_ROWS, request.param)


def to_epoch_micros(offset_micros: int) -> int:
    return int(BASE_TIME.timestamp()) * 10**6 + offset_micros


def make_closed_sessions(intervals: list[tuple[int, int]]) -> list[dict]:
    return [
        make_login(
            2 * n + endpoint,
            event_type,
            make_timestamp(micros=interval[endpoint]),
            syslogtag=f"sshd[{n}]",
        )
        for n, interval in enumerate(intervals)
        for endpoint, event_type in enumerate([START, END])
    ]


def collect_peak_concurrency(spark, history: list[dict]) -> list[tuple]:
    sessions_df = sessions.build_login_sessions(
        make_dataframe(spark, "login_history", history)
    )
    return collect_rows(sessions.compute_peak_concurrency(sessions_df.repartition(4)))


def test_adjacent_sessions_with_many_tied_timestamps_do_not_overlap(spark):
    intervals = [(0, 10)] * 30 + [(10, 20)] * 30 + [(20, 25), (40, 47)]
    assert_same_rows(
        collect_peak_concurrency(spark, make_closed_sessions(intervals)),
        [("gate", 62, 30, to_epoch_micros(0), 32)],
    )


def test_peak_concurrency_ignores_duplicates_and_sessions_without_key_or_duration(
    spark,
):
    history = make_closed_sessions([(0, 10), (5, 12), (6, 6), (11, 15)]) * 2
    history.append(history[0] | {"remote_ip": None})
    history.append(
        make_login(50, START, make_timestamp(micros=7), syslogtag="never closed")
    )
    for n, column in enumerate(["host", "local_user", "syslogtag", "send_timestamp"]):
        history.append(
            make_login(60 + n, START, make_timestamp(micros=1)) | {column: None}
        )
        history.append(
            make_login(70 + n, END, make_timestamp(micros=99)) | {column: None}
        )
    assert_same_rows(
        collect_peak_concurrency(spark, history),
        [("gate", 3, 2, to_epoch_micros(5), 15)],
    )
    assert collect_peak_concurrency(spark, []) == []


def test_session_pairing_removes_only_exact_duplicates(spark):
    history = [
        make_login(1, START, make_timestamp(micros=1), remote_ip=None),
        make_login(1, START, make_timestamp(micros=1), remote_ip=""),
        make_login(1, START, make_timestamp(micros=2)),
        make_login(2, END, make_timestamp(micros=2)),
        make_login(3, END, make_timestamp(micros=3)),
        make_login(4, START, make_timestamp(micros=4), local_user=""),
        make_login(4, END, make_timestamp(micros=9), local_user=""),
    ]
    for n, column in enumerate(["host", "local_user", "syslogtag", "send_timestamp"]):
        history.append(make_login(10 + n, START) | {column: None})
    sessions_df = sessions.build_login_sessions(
        make_dataframe(spark, "login_history", history * 3)
    )
    assert_same_rows(
        collect_rows(sessions_df),
        [
            (1, "gate", "ann", None, to_epoch_micros(1), None, None, None),
            (1, "gate", "ann", "", to_epoch_micros(1), None, None, None),
            (
                1,
                "gate",
                "ann",
                "192.0.2.1",
                to_epoch_micros(2),
                2,
                to_epoch_micros(2),
                0,
            ),
            (4, "gate", "", "192.0.2.1", to_epoch_micros(4), 4, to_epoch_micros(9), 5),
        ],
    )


def test_command_attribution_handles_ties_nulls_and_duplicates(spark):
    starts = [
        (1, 10, "a"),
        (2, 10, "a"),
        (3, 20, "b"),
        (4, 30, None),
        (5, 40, ""),
        (6, 90, "c"),
    ]
    history = [
        make_login(
            n,
            START,
            make_timestamp(micros=time),
            syslogtag=tag,
            remote_ip=tag and f"192.0.2.{n}",
        )
        for n, time, tag in starts
    ]
    history.append(make_login(7, END, make_timestamp(micros=11), syslogtag="a"))
    cases = [
        (100, 9, "a", None, None),
        (101, 10, "a", 2, "tag"),
        (102, 20, "a", 2, "tag"),
        (102, 20, "b", 3, "tag"),
        (103, 25, "c", 3, "account"),
        (103, 25, "d", 3, "account"),
        (104, 25, None, 3, "account"),
        (105, 30, None, 4, "account"),
        (106, 30, "b", 3, "tag"),
        (107, 30, "", 4, "account"),
        (108, 40, "", 5, "tag"),
    ]
    command_rows = [
        make_login(n, None, make_timestamp(micros=time), syslogtag=tag)
        for n, time, tag, *_ in cases
    ]
    logins_by_id = {
        n: (n, to_epoch_micros(time), tag and f"192.0.2.{n}") for n, time, tag in starts
    }
    expected = [
        (n, *logins_by_id.get(login_id, [None] * 3), match_type)
        for n, _, _, login_id, match_type in cases
    ]
    for n, column in enumerate(["host", "local_user", "send_timestamp"]):
        history.append(make_login(10 + n, START, syslogtag="a") | {column: None})
        command_rows.append(
            make_login(200 + n, None, make_timestamp(micros=50), syslogtag="a")
            | {column: None}
        )
        expected.append((200 + n, None, None, None, None))
    attributed_df = commands.attribute_commands(
        make_dataframe(spark, "command_history", command_rows * 2),
        make_dataframe(spark, "login_history", history * 2),
    )
    assert_same_rows(collect_rows(attributed_df), expected)
