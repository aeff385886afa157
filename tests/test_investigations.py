"""Tests for investigation jobs on small incidents with known results. All data is synthetic."""

from auditloom.plans import detections, watchlists
from tests.builders import (
    make_timestamp,
    make_event,
    make_login,
    make_rule,
    write_input_tables,
)
from tests.comparison import assert_same_rows, collect_rows

SESSION_START = "session start"


def test_detects_brute_force_compromise_in_middle_of_login_chain(spark, tmp_path):
    source_ip_by_host = {"jump": "192.0.2.1", "web": "10.0.0.0", "db": "10.0.0.1"}
    inventory = [
        {"host_id": n, "host": host, "host_ip": f"10.0.0.{n}"}
        for n, host in enumerate(source_ip_by_host)
    ]
    login_chain = [
        make_login(
            n, SESSION_START, make_timestamp(10 * n), host=host, remote_ip=source_ip
        )
        for n, (host, source_ip) in enumerate(source_ip_by_host.items())
    ]
    failed_logins = [
        make_login(
            10 + n,
            "failed login",
            make_timestamp(5 + n),
            host="web",
            remote_ip="10.0.0.0",
        )
        for n in range(5)
    ]
    commands = [
        make_login(
            20 + n, None, make_timestamp(10 * n + 1), host=host, command=f"on {host}"
        )
        for n, host in enumerate(source_ip_by_host)
    ]
    tables = {"login_history": login_chain + failed_logins, "command_history": commands}
    input_dir = write_input_tables(tmp_path, host_inventory=inventory, **tables)
    result_df = detections.break_in_commands(spark, input_dir)
    assert_same_rows(
        collect_rows(
            result_df.select("command", "origin_event_id", "origin_ip", "hops")
        ),
        [("on web", 1, "10.0.0.0", 0), ("on db", 1, "10.0.0.0", 1)],
    )


def test_attributes_ip_to_latest_login_in_previous_24_hours(spark, tmp_path):
    windows_logon = "Successful Logon: User Name:Bo Workstation Name:Pc7 Source Network Address:192.0.2.1"
    history = [
        make_login(1, SESSION_START, make_timestamp(micros=-1), local_user="too early"),
        make_login(2, SESSION_START, make_timestamp(), local_user="ann"),
        make_login(3, SESSION_START, make_timestamp(60), local_user="superseded"),
        make_login(4, SESSION_START, make_timestamp(24 * 60), local_user="cy"),
        make_login(5, SESSION_START, make_timestamp(24 * 60, 1), local_user="too late"),
    ]
    alert = make_event(
        9, "scan of 192.0.2.2 by 192.0.2.1 and 192.0.2.1.", make_timestamp(24 * 60)
    )
    input_dir = write_input_tables(
        tmp_path,
        raw_logs=[
            make_event(3, windows_logon, make_timestamp(60), programname="NT"),
            alert,
            alert,
        ],
        login_history=history,
        watch_rules=[make_rule("scans", patterns=["scan"])],
    )
    assert_same_rows(
        collect_rows(watchlists.alert_account_attribution(spark, input_dir)),
        [
            (9, "192.0.2.1", "scans", 4, "cy", "Pc7", 3),
            (9, "192.0.2.2", "scans", None, None, None, 0),
        ],
    )
