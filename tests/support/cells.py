"""Pure-Python reference parsers for ID and date cells, used to verify the Spark expressions."""

import re
from datetime import datetime


def reference_parse_id(text):
    match = re.fullmatch(r"([+-]?[0-9]+)(\.[0-9]+)?", text.strip())
    return int(match[1]) if match and -(2**63) <= int(match[1]) < 2**63 else None


def reference_parse_timestamp(text):
    time_pattern = r"(?:[ T](\d\d?):(\d\d)(?::(\d\d)(?:\.(\d{1,6}))?)?)?"
    if iso_match := re.fullmatch(
        rf"(\d{{4}})-(\d\d)-(\d\d){time_pattern}", text.strip(), re.ASCII
    ):
        year, month, day, *time_parts, fraction = iso_match.groups("0")
    elif us_match := re.fullmatch(
        rf"(\d\d?)/(\d\d?)/(\d{{4}}){time_pattern}", text.strip(), re.ASCII
    ):
        month, day, year, *time_parts, fraction = us_match.groups("0")
    else:
        return None
    try:
        return datetime(
            *map(int, (year, month, day, *time_parts, fraction.ljust(6, "0")))
        )
    except ValueError:
        return None
