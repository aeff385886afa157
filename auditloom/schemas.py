"""Explicit schemas for all input and audit tables. Schemas are never inferred from files."""

RAW_EVENTS = (
    "event_id bigint, headers map<string,string>, body binary, received_at timestamp, "
    "sender_ip string"
)

SPOOL_EVENT = "event_id bigint, headers map<string,string>, body string"

RULES = (
    "rule_name string, priority int, sensors array<string>, ips array<string>, "
    "domains array<string>, accounts array<string>, programs array<string>, patterns array<string>"
)

RULE_FILES = "revision bigint, deployed_at timestamp, yaml_text string"

LOGIN_AUDIT = (
    "event_id bigint, message_type string, host string, send_timestamp timestamp, "
    "syslogtag string, local_user string, remote_ip string, existing_user string"
)

COMMAND_AUDIT = (
    "event_id bigint, command string, host string, send_timestamp timestamp, local_user string, "
    "syslogtag string"
)

TABLES = {
    "raw_logs": RAW_EVENTS,
    "spool_lines": "line_id bigint, file_name string, line_text string",
    "watch_rules": RULES,
    "rule_files": RULE_FILES,
    "login_history": LOGIN_AUDIT,
    "command_history": COMMAND_AUDIT,
    "threat_indicators": (
        "indicator_id bigint, rule_field string, term string, feed string, valid_from timestamp, "
        "valid_until timestamp"
    ),
    "host_inventory": "host_id bigint, host string, host_ip string, platform string, site string",
    "net_blocks": "block_id bigint, block_cidr string, net_name string, geo_region string",
    "alert_verdicts": "verdict_id bigint, event_id bigint, decided_at timestamp, malicious boolean",
}
