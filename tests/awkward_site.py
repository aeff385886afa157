"""A small test site built to maximize edge cases. All log lines and commands are synthetic.

Values are sampled from short lists and timestamps from a coarse grid, so ties, exact boundaries,
nulls, duplicates and skewed keys are common. Some text is deliberately corrupted.
"""

import random
from datetime import datetime, timedelta, timezone

import yaml

from tests.builders import ABSENT, make_timestamp, make_event, make_login, make_rule

HOSTS = ["gate"] * 5 + ["GATE", "web", "Db", "größe", "", None]
USERS = ["root"] * 4 + ["ann", "Ann", "bob", "zoë", "PC7$", "a"]
TAGS = ["sshd[1]"] * 4 + ["sshd[2]", "", None]
SOURCE_IPS = ["203.0.113.1"] * 4 + [
    "10.0.0.1",
    "10.0.0.12",
    "10.0.0.3",
    "198.51.100.7",
    "2001:db8::1",
]
EDGE_CASE_SOURCE_IPS = [
    *(
        None,
        "",
        "::",
        "::1",
        "1::",
        ":::",
        "1::2::3",
        ":1",
        "1:2:3:4:5:6:7::",
        "1:2:3:4:5:6:7::8",
    ),
    *(
        "2001:DB8:0:0:0:0:0:1",
        "1:2:3:4:5:6:7",
        "::ffff:10.0.0.1",
        "1:2:3:4:5:6:1.2.3.4",
        "12345::",
    ),
    *("1.2.3.4::", "[2001:db8::1]", "fe80::1%eth0"),
    *("010.0.0.1", "10.0.0.256", "10.0.0.1\n", "10.0"),
]
COMMANDS = [
    *(
        "curl -O http://www.Bad.test/x",
        "/usr/bin/wget notbad.test",
        "chmod +x x",
        "./x",
        "./chmod",
    ),
    *("/tmp/curl", "  ls\t-l", "ls", "cd /", "vi résumé", "dir/", " ", ""),
]
BODY_TEMPLATES = {
    "sshd": [
        *["Failed password for {user} from {ip} port 22 ssh2"] * 4,
        *["Accepted password for {user} from {ip} port 22 ssh2"] * 2,
        *["User {user} attempting to execute command {command} on command line"] * 3,
        "Accepted publickey for {user}",
        "pam_unix(sshd:session): session closed for user {user}",
        "Failed password for invalid user {user} from {ip} port 22 ssh2",
        "Failed password for invalid user  from {ip} port 22 ssh2",
        "Failed password for invalid user Accepted x for {user} from 192.0.2.5 port 1 "
        "from {ip} port 2",
        "Failed password for invalid user attempting to execute command",
        "Failed publickey for {user} from {ip} port 22 ssh2",
    ],
    "NT": [
        "An account was successfully logged on. Logon ID:0x9 New Logon: Account Name:{user} "
        "Logon ID:{id} Network Information: Workstation Name:{pc} Source Network Address:{ip}",
        "An account failed to log on. Account For Which Logon Failed: Account Name:{user} "
        "Network Information: Workstation Name:{pc} Source Network Address:{ip}",
        "An account failed to log on. sambatestCS Logon Failure: User Name:{user}",
        "Successful Network Logon: User Name:{user} Logon ID:(0x0,{id}) Workstation Name:{pc} "
        "Source Network Address:{ip}",
        "Successful Logon: User Name:{user} Workstation Name:{pc} Source Network Address: -",
        *["User Logoff: User Name:{user} Logon ID:(0x0,{id})"] * 2,
    ],
    "named": [
        *["query bad.test from {ip}"] * 4,
        "query WWW.BAD.TEST. from {ip}",
        "query bad.test.example x-bad.test bad.test_ from {ip}.. 1.2.3.4.5 .1.2.3.4",
        "größer 報告 GRÖSSER",
    ],
    "probe": ["heartbeat", "heartbeat", "collector self test", ""],
}
INVALID_TIMESTAMPS = [
    *(
        ABSENT,
        None,
        "",
        "2024-02-30T00:00:00Z",
        "2024-06-03 00:00:00Z",
        "2024-06-03T00:00:00",
    ),
    *("2031-01-01T00:00:00.123456789-05:00", "1000-01-01T00:00:00.000001+00:00"),
]


def tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate the site's tables, keyed by name. Events and audit rows are in random order."""
    rng = random.Random(seed)
    events = [_generate_event(rng, i) for i in range(900)]
    events += [_generate_brute_force_event(rng, len(events) + i) for i in range(80)]
    return {
        "raw_logs": _with_duplicates(
            rng, events + _generate_resent_events(rng, events)
        ),
        "login_history": _with_duplicates(rng, _generate_logins(rng)),
        "command_history": _with_duplicates(
            rng, [_generate_command(rng, i) for i in range(400)]
        ),
        "alert_verdicts": [_verdict(rng, i, events) for i in range(500)],
        "threat_indicators": _generate_indicators(rng),
        "watch_rules": _rules(),
        "rule_files": _make_rule_files(),
        "host_inventory": _make_host_inventory(),
        "net_blocks": _make_network_blocks(),
    }


def _time(rng: random.Random, day_offsets: tuple[float, ...]) -> datetime:
    minutes = rng.choice(day_offsets) * 24 * 60 + rng.randrange(-6, 7) * 5
    return make_timestamp(minutes, micros=rng.choice([0, 0, 0, 1, -1]))


def _generate_event(rng: random.Random, event_id: int) -> dict:
    choice = rng.choice
    program = choice(["sshd", "sshd", "sshd", "NT", "named", "named", "probe"])
    body = choice(BODY_TEMPLATES[program]).format(
        user=choice(USERS),
        ip=choice(SOURCE_IPS),
        command=choice(COMMANDS),
        id=choice(["0xA", "0xa", "0xB"]),
        pc=choice(["PC7", ""]),
    )
    received_at = _time(rng, (0, 0, 0, 0.25, 0.5, 1, 3, 3))
    sent_at = received_at - timedelta(minutes=choice([0, 0, 0, 5, 120, -120, 121]))
    tz = timezone(timedelta(minutes=choice([0, 330, -300])))
    headers = {"host": choice(HOSTS), "timestamp": sent_at.astimezone(tz).isoformat()}
    headers |= {"syslogtag": choice(TAGS), "programname": program}
    header_overrides = [
        {"timestamp": choice(INVALID_TIMESTAMPS)},
        {"host": ABSENT},
        {"category": "Monitoring"},
        {"event": "Monitoring"},
        {
            "origin": choice(["NT", "sshd", "Monitoring "]),
            "programname": choice([None, ABSENT]),
        },
        {"programname": ABSENT, "syslogtag": ABSENT},
    ]
    headers |= choice(header_overrides) if rng.random() < 0.3 else {}
    payload = (
        f"{program}[7]: {body}" if headers["syslogtag"] is ABSENT else body
    ).encode()
    corrupted = [
        None,
        payload + b"\n",
        payload[:-9],
        b"\xed\xa0\x80" + payload + b"\xf0\x9f",
    ]
    event = make_event(
        event_id,
        choice(corrupted) if rng.random() < 0.1 else payload,
        received_at,
        **headers,
    )
    event["sender_ip"] = choice(["10.0.0.1", "10.0.0.9", None])
    return event | {"headers": choice([None, []])} if rng.random() < 0.03 else event


def _generate_brute_force_event(rng: random.Random, event_id: int) -> dict:
    body = f"Failed password for {rng.choice(USERS)} from 203.0.113.1 port 22 ssh2"
    return make_event(event_id, body, _time(rng, (1,)), host=rng.choice(HOSTS))


def _generate_resent_events(rng: random.Random, events: list[dict]) -> list[dict]:
    return [
        original
        | {
            "event_id": len(events) + i,
            "headers": original["headers"] and original["headers"][::-1],
            "received_at": original["received_at"]
            + timedelta(minutes=rng.choice([-5, 0, 5])),
        }
        for i, original in enumerate(rng.choices(events[:20], k=40))
    ]


def _generate_logins(rng: random.Random) -> list[dict]:
    choice = rng.choice
    message_types = (
        ["session start"] * 3 + ["session end"] * 2 + ["failed login"] * 4 + [None]
    )
    baseline_logins = [
        {
            "message_type": choice(message_types),
            "time": choice([None] + [_time(rng, (-63, -33, -33, -33, -32, -2))] * 20),
            "host": choice(HOSTS),
            "syslogtag": choice(TAGS),
            "local_user": choice([*USERS, None]),
            "remote_ip": choice(
                SOURCE_IPS if rng.random() < 0.85 else EDGE_CASE_SOURCE_IPS
            ),
        }
        for _ in range(1500)
    ]
    password_spray_logins = [
        {
            "message_type": choice(["failed login"] * 4 + ["session start"]),
            "time": _time(rng, (-20, -19)),
            "local_user": f"staff{rng.randrange(14)}",
        }
        for _ in range(100)
    ]
    invalid_user_logins = [
        {
            "message_type": "failed login",
            "remote_ip": f"198.51.100.{source}",
            "local_user": username,
            "existing_user": "N",
        }
        for source in range(40)
        for username in [
            "admin",
            *(f"guess{source // 8 * 9 + n}" for n in rng.sample(range(6), 4)),
        ]
    ]
    dormant_account_logins = [
        {
            "message_type": "session start",
            "time": make_timestamp(-1440 * days_ago, micros),
            "local_user": "sleeper",
        }
        for days_ago, micros in [(91, 0), (61, 0), (61, 0), (31, -1), (1, 0)]
    ]
    rows = (
        baseline_logins
        + password_spray_logins
        + invalid_user_logins
        + dormant_account_logins
    )
    stubs = [make_login(i, None, None) for i in range(30)]
    misdated = [
        make_login(i, "session start", make_timestamp(-9000)) for i in range(30, 40)
    ]
    return (
        stubs + misdated + [make_login(10_000 + i, **row) for i, row in enumerate(rows)]
    )


def _generate_command(rng: random.Random, index: int) -> dict:
    return {
        "event_id": 20_000 + index,
        "command": rng.choice([*COMMANDS, None, f"tool{index % 9}"]),
        "host": rng.choice(HOSTS),
        "send_timestamp": rng.choice([None] + [_time(rng, (-64, -33, -33, -2))] * 20),
        "local_user": rng.choice(["root", "root", "ann", None]),
        "syslogtag": rng.choice([*TAGS, "sshd[3]"]),
    }


def _verdict(rng: random.Random, verdict_id: int, events: list[dict]) -> dict:
    event = rng.choice(events)
    likely_malicious = b"Failed" in (event["body"] or b"")
    return {
        "verdict_id": verdict_id,
        "event_id": rng.choice([event["event_id"]] * 9 + [-1]),
        "decided_at": make_timestamp(rng.randrange(2)),
        "malicious": rng.choice([likely_malicious] * 12 + [not likely_malicious, None]),
    }


def _generate_indicators(rng: random.Random) -> list[dict]:
    terms = ["bad.test"] * 8 + [
        " BAD.test ",
        "10.0.0.1",
        "2001:db8::1",
        "größer",
        "報",
        "a",
    ]
    terms += [".test", "for root from", "", " ", None]
    return [
        {
            "indicator_id": indicator_id,
            "rule_field": "domains",
            "term": rng.choice(terms),
            "valid_from": rng.choice([None, _time(rng, (0, 1)), _time(rng, (0,))]),
            "valid_until": rng.choice([None, _time(rng, (0, 3)), _time(rng, (0,))]),
        }
        for indicator_id in range(150)
    ]


def _rules() -> list[dict]:
    return [
        make_rule("other sensor", 0, sensors=["net", None], patterns=["a"]),
        make_rule("no sensor", 0, sensors=None),
        make_rule("empty list", 0, ips=[], patterns=["a"]),
        make_rule("empty term", 0, patterns=["", None]),
        make_rule("x MONITORING-patterns 1", 1, patterns=["heartbeat", "heartbeat"]),
        make_rule("Monitoring", 2, patterns=["collector self test"]),
        make_rule(
            "download", 3, domains=["bad.test", "Bad.test"], programs=["curl", "wget"]
        ),
        make_rule(
            "domain", 4, domains=["bad.test", *(f"unused{n}.test" for n in range(40))]
        ),
        make_rule("Domain", 4, domains=["bad.test"], ips=["10.0.0.1"]),
        make_rule("größer", 5, patterns=["größer 報告", "a.*b"]),
        make_rule("hidden", 6, patterns=["heartbeat"], programs=["beat", "heartbeat"]),
        make_rule(
            "scanner", 7, sensors=["csl", "csl"], ips=["203.0.113.1", "203.0.113.0/24"]
        ),
    ]


def _make_rule_files() -> list[dict]:
    reordered_rules = {
        rule["rule_name"]: rule for rule in [*_rules()[:2:-1], make_rule("anything")]
    }
    yaml_texts = ["{}", yaml.safe_dump(reordered_rules, sort_keys=False), "cut: [off"]
    return [
        {"revision": n, "deployed_at": make_timestamp(n), "yaml_text": yaml_texts[n]}
        for n in range(3)
    ]


def _make_host_inventory() -> list[dict]:
    entries = [
        ("gate", "10.0.0.9", "old"),
        ("Gate", "10.0.0.1", "north"),
        ("retired", "10.0.0.12", "north"),
        ("WEB", "10.0.0.12", None),
        ("GRÖßE", "10.0.0.3", "south"),
        ("quiet", None, "south"),
    ]
    return [
        {"host_id": host_id, "host": host, "host_ip": host_ip, "site": site}
        for host_id, (host, host_ip, site) in enumerate(entries)
    ]


def _make_network_blocks() -> list[dict]:
    entries = [
        *(
            ("0.0.0.0/0", "four"),
            ("::/0", "six"),
            ("10.0.0.0/8", None),
            ("10.0.0.13/30", "lab"),
        ),
        *(
            ("203.0.113.0/24", "east"),
            ("203.0.113.9/24", "west"),
            ("2001:DB8::/32", "far"),
        ),
        *(
            ("::ffff:10.0.0.0/104", "mapped"),
            ("::1/128", "self"),
            ("10.0.0.1/33", "too long"),
        ),
        *(
            ("10.0.0.1", "bare"),
            ("10.0.0.1/", "blank"),
            (" 10.0.0.1/32", "padded"),
            (None, "none"),
        ),
    ]
    return [
        {
            "block_id": block_id,
            "block_cidr": cidr,
            "net_name": f"net{block_id}",
            "geo_region": region,
        }
        for block_id, (cidr, region) in enumerate(entries)
    ]


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    all_rows = rows + rng.choices(rows, k=len(rows) // 10) + [rng.choice(rows)] * 50
    rng.shuffle(all_rows)
    return all_rows
