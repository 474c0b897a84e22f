"""Fetch writer schemas from a schema registry's REST API."""

import json
from collections.abc import Callable
from urllib.parse import quote
from urllib.request import urlopen

from keyrelay.sources.wire_records import REGISTRATION_SUBJECT, WriterSchema

_TIMEOUT_SECONDS = 30


def _get_json(url: str):
    with urlopen(url, timeout=_TIMEOUT_SECONDS) as response:
        return json.load(response)


class RegistrySubject:
    """Client for one registry subject. Schema versions are immutable, so they are cached."""

    def __init__(
        self,
        url: str,
        subject: str = REGISTRATION_SUBJECT,
        get_json: Callable = _get_json,
    ):
        self._versions_url = (
            f"{url.rstrip('/')}/subjects/{quote(subject, safe='')}/versions"
        )
        self._get_json = get_json
        self._known: dict[int, WriterSchema] = {}

    def versions(self) -> list[WriterSchema]:
        """Return all versions, including soft-deleted ones, which old records may still use."""
        for version in self._get_json(f"{self._versions_url}?deleted=true"):
            if version not in self._known:
                response = self._get_json(
                    f"{self._versions_url}/{version}?deleted=true"
                )
                self._known[version] = WriterSchema(
                    version, response["id"], response["schema"]
                )
        return sorted(self._known.values())
