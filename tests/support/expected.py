"""Validate the output of jobs whose expected rows can be specified exactly."""

import json

from lateline.plans import sql

ERROR_PREFIX = "❌ Error fetching real-time data: "


def _is_error_text(text: str) -> bool:
    return text.startswith(ERROR_PREFIX) and text != ERROR_PREFIX


def _is_valid_payload(row: dict) -> bool:
    ((key, content),) = json.loads(row["payload"]).items()
    if "kind" not in row:
        required_parts = (
            str(row[name]) for name in ("service_date", "n_runs", "n_late_runs")
        )
        return key == "content" and all(part in content for part in required_parts)
    is_valid_content = (
        content == row["report"] if row["kind"] == "delay" else _is_error_text(content)
    )
    return key == "content" and is_valid_content


def _is_valid_notice(row: dict) -> bool:
    unreadable_message = (
        "❌ Error downloading or extracting GTFS files: " + row["reason"]
    )
    expected = (
        unreadable_message
        if row["problem"] == "unreadable"
        else "❌ Required GTFS files are missing."
    )
    return bool(row["reason"]) and row["message"] == expected


# Row-level validators for the trailing free-text columns, whose exact wording may vary.
_FREE_TEXT_VALIDATORS = {
    "payload": _is_valid_payload,
    "error": lambda row: bool(row["error"]) == row["failed"],
    "message": lambda row: _is_error_text(row["message"]),
}
