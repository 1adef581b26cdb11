"""A fake API that returns canned responses without network access."""

import json
from urllib.parse import parse_qsl, urlsplit


def answer(url: str, timeout: float) -> tuple[int, str]:
    """Return two hours of data per requested field. Negative latitudes get HTTP 503, and those above 80 time out."""
    query = dict(parse_qsl(urlsplit(url).query))
    if float(query["latitude"]) > 80:
        raise TimeoutError(f"no answer within {timeout} seconds")
    if float(query["latitude"]) < 0:
        return 503, "busy"
    series = dict.fromkeys(query["hourly"].split(","), [1.5, timeout])
    return 200, json.dumps(
        {"hourly": {"time": ["2026-01-31T23:00", "2026-02-01T00:00"], **series}}
    )


def refuse(url: str, timeout: float) -> tuple[int, str]:
    """Raise ``AssertionError`` on any request, for runs that must not call the API."""
    raise AssertionError(f"unexpected request {url}")


def outage(url: str, timeout: float) -> tuple[int, str]:
    """Return HTTP 503 for every request."""
    return 503, "down"


def answer_the_south(url: str, timeout: float) -> tuple[int, str]:
    """Serve only negative latitudes, to verify that a retry requests only the cities that got a 503 from ``answer``."""
    return (
        answer(url.replace("latitude=-", "latitude="), timeout)
        if "latitude=-" in url
        else refuse(url, timeout)
    )
