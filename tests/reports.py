"""Synthetic connection reports, IP ranges and location points."""

import json

from tests.support import at

BASE_IP = 10 << 24
IP_RANGES = [
    (BASE_IP, BASE_IP + 100_000, ["中国", "Wide", "", "", "A/B"]),
    (BASE_IP + 10, BASE_IP + 20, ["中国", "Inner", None, "", "/C", "more"]),
    (BASE_IP + 30, BASE_IP + 30, ["中国", "Short"]),
    (BASE_IP + 50, BASE_IP + 40, ["中国", "Backwards", "", "", ""]),
]


def make_report_json(ext, action="msg_server_fail", ip="10.0.0.5", **overrides) -> str:
    fields = {
        "ct_code": "web",
        "app_version": "1",
        "ip": ip,
        "action_code": action,
        "ext": ext,
    }
    return json.dumps([fields | overrides])


def make_location_write(write_id, offset_seconds, city, count, failed=True):
    action, status = (
        ("msg_server_fail", "svr_ip_invalid") if failed else ("msg_server_con", "x")
    )
    return write_id, at(offset_seconds), action, status, "中国", "P", city, "I", count
