"""HTTP clients for the feed and the website."""

from collections.abc import Mapping
from typing import Any

try:
    import requests
except ImportError:
    requests = None

# Names required by the upstream sources: the feed's auth header and pagination parameter, and the form's code field.
ACCESS_KEY_HEADER = "AccountKey"
OFFSET_PARAMETER = "$skip"
CODE_FIELD = "bscode"
TIMEOUT_SECONDS = 30


class HttpFeedClient:
    """Client for the paginated feed at ``url``, where the ``{download_id}`` placeholder identifies the listing.

    Pass ``credentials`` for feeds that require account details in each request body in addition to the access key.
    """

    def __init__(
        self,
        url: str,
        access_key: str,
        credentials: Mapping[str, str] | None = None,
        session: "requests.Session | None" = None,
    ):
        self._url, self._credentials = url, credentials
        self._session = session or _create_session()
        self._session.headers[ACCESS_KEY_HEADER] = access_key

    def get(self, download: Mapping[str, Any], page_offset: int) -> tuple[int, str]:
        """Fetch one page and return its HTTP status code and response body."""
        response = self._session.get(
            self._url.format_map(download),
            params={OFFSET_PARAMETER: page_offset},
            json=self._credentials,
            timeout=TIMEOUT_SECONDS,
        )
        return response.status_code, response.content.decode(errors="replace")

    def close(self) -> None:
        """Close the pooled connections."""
        self._session.close()


class HttpSiteClient:
    """Client that submits the search form at ``url`` for one stop code at a time."""

    def __init__(self, url: str, session: "requests.Session | None" = None):
        self._url = url
        self._session = session or _create_session()

    def fetch(self, key: Mapping[str, Any]) -> str:
        """Fetch the result page for a lookup key."""
        return _get_response_text(
            self._session.post(
                self._url, data={CODE_FIELD: key["code"]}, timeout=TIMEOUT_SECONDS
            )
        )

    def search_form(self) -> str:
        """Fetch the search form page, whose dropdown lists the available stop codes."""
        return _get_response_text(self._session.get(self._url, timeout=TIMEOUT_SECONDS))

    def close(self) -> None:
        """Close the pooled connections."""
        self._session.close()


def _create_session() -> "requests.Session":
    if requests is None:
        raise ImportError(
            "Reading the live sources needs the requests package: install stopledger[live]."
        )
    return requests.Session()


def _get_response_text(response: "requests.Response") -> str:
    response.raise_for_status()
    if "charset" not in response.headers.get("Content-Type", "").lower():
        response.encoding = "utf-8"
    return response.text
