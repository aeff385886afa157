"""Tests for event decoding and parsing. All log lines are synthetic, some deliberately corrupted."""

import random
from datetime import datetime, timedelta, timezone

import pytest

from auditloom.operators import audit, envelope, extraction
from auditloom.plans import events as event_jobs
from auditloom.plans import feed
from tests.builders import (
    ABSENT,
    make_timestamp,
    make_event,
    make_logs_df,
    generate_corrupted_texts,
    write_input_tables,
)
from tests.comparison import assert_matches_sql, collect_rows

DC_LOGIN = (
    "An account was successfully logged on. Subject: Account Name:DC1$ New Logon: "
)
DC_FAILURE = "An account failed to log on. Account For Which Logon Failed: "
IP = "192.0.2.9"
UNPARSED = (None,) * 5


def format_network_info(workstation: str = "PC7", address: str = IP) -> str:
    return f" Network Information: Workstation Name:{workstation} Source Network Address:{address}"


# Maps each message body to its expected (kind, account, address, workstation, command).
SSH_CASES = {
    f"Accepted password for Ann from {IP} port 22 ssh2": (
        "ssh_login",
        "Ann",
        IP,
        None,
        None,
    ),
    "Accepted key for ann from 2001:db8::1": (
        "ssh_login",
        "ann",
        "2001:db8::1",
        None,
        None,
    ),
    "Accepted publickey for ann": ("ssh_login", "ann", None, None, None),
    "pam_unix: session closed for user ann": ("ssh_logout", "ann", None, None, None),
    f"Failed password for root from {IP} port 1": (
        "ssh_failure",
        "root",
        IP,
        None,
        None,
    ),
    f"Failed password for invalid user x from {IP}": (
        "ssh_invalid_user",
        "x",
        IP,
        None,
        None,
    ),
    f"Failed password for invalid user  from {IP}": (
        "ssh_invalid_user",
        None,
        IP,
        None,
        None,
    ),
    "User ann attempting to execute command ls  -l on command line": (
        ("ssh_command", "ann", None, None, "ls  -l")
    ),
    "User ann attempting to execute command ls on command line\n": UNPARSED,
    "User ann attempting to execute command a\u2028b on command line": UNPARSED,
    "User ann attempting to execute command  on command line": UNPARSED,
    "Accepted, then session closed for user ann": UNPARSED,
    "Failed password for ann, an invalid user": UNPARSED,
    f"Failed publickey for ann from {IP}": UNPARSED,
    "": UNPARSED,
    None: UNPARSED,
}
WINDOWS_CASES = {
    f"{DC_LOGIN}Account Name:Ann{format_network_info('')}": (
        "dc_login",
        "Ann",
        IP,
        None,
        None,
    ),
    f"{DC_LOGIN}Account Name:PC7${format_network_info()}": (
        "dc_ws_login",
        "PC7",
        IP,
        "PC7",
        None,
    ),
    f"{DC_LOGIN}Account Name:bo{format_network_info(address='[' + IP)}": (
        "dc_ws_login",
        "bo",
        IP,
        "PC7",
        None,
    ),
    f"{DC_FAILURE}Account Name:Ann{format_network_info('')}": (
        "dc_failure",
        "Ann",
        IP,
        None,
        None,
    ),
    f"{DC_FAILURE}Account Name:PC7${format_network_info()}": (
        "dc_ws_failure",
        "PC7$",
        IP,
        "PC7",
        None,
    ),
    f"Successful Logon: User Name:A{format_network_info(address='::1')}": (
        "ts_login",
        "A",
        "::1",
        "PC7",
        None,
    ),
    "User Logoff: User Name:PC7$ Domain:LAB": ("ts_logoff", "PC7", None, None, None),
    f"Logon Failure: User Name:Ann{format_network_info(address='-')}": (
        "ts_failure",
        "Ann",
        None,
        None,
        None,
    ),
    f"{DC_LOGIN}Account Name:a{format_network_info()}": UNPARSED,
    f"{DC_LOGIN}\nAccount Name:ann{format_network_info()}": UNPARSED,
    f"{DC_LOGIN}Account Name:ann{format_network_info(address='2001:db8::1')}": UNPARSED,
    f"{DC_FAILURE}Account Name:sambatestCS{format_network_info()}": UNPARSED,
    f"Successful Network Logon: User Name:Ann{format_network_info(address=' -')}": UNPARSED,
    "User Logoff: User Name: ann": UNPARSED,
}


@pytest.mark.parametrize(
    ("program", "cases"), [("sshd", SSH_CASES), ("NT", WINDOWS_CASES)]
)
def test_extracts_fields_from_each_message_format(spark, program, cases):
    parsed_df = extraction.parse_events(
        make_logs_df(
            spark, [make_event(0, body, programname=program) for body in cases]
        )
    )
    actual = collect_rows(parsed_df.select("body", "kind", *extraction.FIELDS))
    assert {row[0]: row[1:] for row in actual} == cases


def test_validates_by_header_keys_and_routes_by_header_values(spark):
    body = "Accepted password for ann"
    events = [
        make_event(0, body, host=None, timestamp=""),
        make_event(1, body, host=ABSENT, syslogtag=ABSENT, Host="gate"),
        make_event(2, body, programname="SSHD"),
        make_event(3, body, programname=None, origin="sshd"),
        make_event(4, body, team="NT"),
        make_event(5, body) | {"headers": None},
    ]
    parsed_df = envelope.validate_headers(
        extraction.parse_events(make_logs_df(spark, events))
    ).orderBy("event_id")
    assert collect_rows(
        parsed_df.select("missing_headers", envelope.route(), "kind")
    ) == [
        ((), "ssh", "ssh_login"),
        (("host", "syslogtag"), "ssh", None),
        ((), None, None),
        ((), "ssh", "ssh_login"),
        ((), "windows", None),
        (("host", "timestamp", "syslogtag"), None, None),
    ]


def test_decodes_invalid_utf8_with_replacement_characters(spark):
    rng = random.Random(0)
    alphabet = bytes.fromhex(
        "61 00 80 8f 90 9f a0 bf c0 c2 df e0 e1 ed ef f0 f1 f4 f5 ff"
    )
    bodies = [bytes(rng.choices(alphabet, k=rng.randrange(7))) for _ in range(3000)]
    parsed_df = extraction.parse_events(
        make_logs_df(spark, [make_event(n, body) for n, body in enumerate(bodies)])
    )
    expected = {n: body.decode(errors="replace") for n, body in enumerate(bodies)}
    assert dict(collect_rows(parsed_df.select("event_id", "body"))) == expected


def test_parses_only_complete_iso_timestamps(spark):
    noon = datetime(2024, 1, 1, 12, tzinfo=timezone.utc)
    valid_timestamps = {
        "2024-01-01T12:00:00Z": noon,
        "2024-01-01T14:00:00.123456789+02:00": noon + timedelta(microseconds=123456),
        "2023-12-31T18:00:00.5-18:00": noon + timedelta(seconds=0.5),
    }
    invalid_timestamps = [
        *(
            "2024-01-01T12:00:00",
            "2024-01-01 12:00:00Z",
            "2024-02-30T12:00:00Z",
            "",
            "1704110400",
        ),
        *(
            "2024-01-01T24:00:00Z",
            "2024-01-01T12:00:00+18:01",
            "2024-01-01T12:00:00Z\n",
        ),
    ]
    decoded_df = make_logs_df(
        spark,
        [
            make_event(0, "", timestamp=text)
            for text in [*valid_timestamps, *invalid_timestamps]
        ],
    )
    expected = {
        text: int(time.timestamp() * 1e6 + 0.5)
        for text, time in valid_timestamps.items()
    }
    actual = dict(collect_rows(decoded_df.select("timestamp", "send_timestamp")))
    assert actual == expected | dict.fromkeys(invalid_timestamps)


def test_audit_lowercases_only_windows_names(spark):
    events = [
        make_event(0, "Failed password for invalid user Änn", host="Gate"),
        make_event(1, "User Logoff: User Name:ÄNN", host="Gate", programname="NT"),
    ]
    logins_df = audit.build_login_rows(make_logs_df(spark, events)).orderBy("event_id")
    assert collect_rows(
        logins_df.select("message_type", "host", "local_user", "existing_user")
    ) == [
        ("failed login", "Gate", "Änn", "N"),
        ("session end", "gate", "änn", "Y"),
    ]


def test_recovers_and_deduplicates_events_missing_program_headers(spark, tmp_path):
    body = f"sshd[42]: Accepted password for ann from {IP}"
    missing_headers = {"programname": ABSENT, "syslogtag": ABSENT}
    events = [
        *[make_event(1, body, **missing_headers)] * 2,
        make_event(
            2, "NT: User Logoff: User Name:Bo", programname=ABSENT, syslogtag="stale"
        ),
        make_event(3, body, host=ABSENT, **missing_headers),
        make_event(4, body, programname=None),
        make_event(5, body, programname=ABSENT, origin="sshd"),
        make_event(6, body) | {"headers": None},
    ]
    recovered_df = event_jobs.recovered_events(
        spark, write_input_tables(tmp_path, raw_logs=events)
    )
    assert sorted(collect_rows(recovered_df)) == [
        (1, "sshd[42]", "ssh_login", "ann", IP, None, None),
        (2, "NT", "ts_logoff", "Bo", None, None, None),
    ]


def test_corrupted_message_parsing_matches_reference_sql(spark, tmp_path):
    insertions = [
        *" \t\n\r\f\x85\xa0\u2028$:-.7٣😀",
        "Accepted",
        "invalid user",
        "User Logoff",
    ]
    bodies = [
        (program, body)
        for program, cases in {"sshd": SSH_CASES, "NT": WINDOWS_CASES}.items()
        for body in generate_corrupted_texts(
            list(filter(None, cases)), insertions, 10_000
        )
    ]
    events = [
        make_event(n, body, programname=ABSENT, via=program)
        for n, (program, body) in enumerate(bodies)
    ]
    input_dir = write_input_tables(tmp_path, raw_logs=events)
    for job in (
        event_jobs.parse_logs,
        event_jobs.infer_program,
        event_jobs.dc_machine_logoff,
    ):
        assert_matches_sql(job(spark, input_dir), job.__name__, input_dir)


def test_long_messages_are_not_truncated(spark):
    command = "x" * 500_000
    body = f"User ann attempting to execute command {command} on command line"
    decoded_df = envelope.infer_program(
        make_logs_df(spark, [make_event(0, body, programname=ABSENT, via="sshd")])
    )
    assert collect_rows(extraction.parse_events(decoded_df).select("command")) == [
        (command,)
    ]


def test_rejects_unknown_event_kinds(spark):
    with pytest.raises(ValueError, match="ssh_logon"):
        extraction.extract_events(make_logs_df(spark, []), ["ssh_logon"])


def test_windows_noise_logon_ids_and_machine_logoffs(spark, tmp_path):
    bodies = [
        f"Logon ID:0x1 {DC_LOGIN}Account Name:Ann Logon ID:0x3E7a Linked Logon ID:0x2{format_network_info()}",
        f"Successful Logon: User Name:Bo Logon ID:(0x0,0x5F){format_network_info()}",
        f"{DC_LOGIN}Account Name:Cy{format_network_info('')}",
        "User Logoff: User Name:PC-7$ Logon ID:(0x0,0x5F)",
        "User Logoff: User Name:Bo",
        f"{DC_LOGIN}Account Name:Ann{format_network_info(address=' -')}",
        f"{DC_FAILURE}Account Name:sambatestCS{format_network_info(address='-')}",
    ]
    events = [
        make_event(event_id, body, programname="NT")
        for event_id, body in enumerate(bodies)
    ]
    input_dir = write_input_tables(
        tmp_path, raw_logs=[*events, make_event(7, bodies[3]), make_event(8, bodies[6])]
    )
    unflagged_rows = [(event_id, False, False) for event_id in range(5)]
    noise_df = event_jobs.windows_noise(spark, input_dir)
    assert sorted(collect_rows(noise_df)) == [
        *unflagged_rows,
        (5, True, False),
        (6, True, True),
    ]
    assert sorted(collect_rows(event_jobs.windows_logon_ids(spark, input_dir))) == [
        (0, "dc_ws_login", "Ann", "0x3E7a"),
        (1, "ts_login", "Bo", "0x5F"),
        (2, "dc_login", "Cy", None),
    ]
    assert collect_rows(event_jobs.dc_machine_logoff(spark, input_dir)) == [
        (3, "gate", "PC-7")
    ]


def test_preview_returns_first_ten_events_per_batch(spark, tmp_path):
    over_limit_batch = [
        make_event(20 - position, "early", make_timestamp(micros=position))
        for position in range(11)
    ]
    at_limit_batch = [
        make_event(event_id, "late", make_timestamp(micros=400_000))
        for event_id in range(30, 40)
    ]
    preview_df = feed.preview_batches(
        spark, write_input_tables(tmp_path, raw_logs=at_limit_batch + over_limit_batch)
    )
    assert collect_rows(
        preview_df.orderBy("batch_start", "place").drop("batch_start", "body")
    ) == [
        *((position, 21 - position, True) for position in range(1, 11)),
        *((position, 29 + position, False) for position in range(1, 11)),
    ]
