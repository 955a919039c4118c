"""Column expressions for parsing URLs and media types and classifying HTTP status codes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substr,
    substring_index,
    trim,
    when,
)

from harvane.functions.columns import ColumnOrName, as_column

# Matches the scheme, optional userinfo and the host (group 1), stopping before any port.
_HOST_PATTERN = (
    r"\A(?i:https?)://(?:[^/?#@]*+@)*+((?:[^/?#:]++|:(?!\d++(?:[/?#]|\z)))++)"
)
_PATH_PATTERN = r"\A[^/]*//[^/?#]*([^?#]*)"
_NUMERIC_SEGMENT_PATTERN = r"/\d++(?=/|\z)"


def host_of(url: ColumnOrName) -> Column:
    """Extract the lowercase host of an HTTP(S) URL, without userinfo or port; null if absent."""
    return lower(get(regexp_extract_all(url, lit(_HOST_PATTERN), 1), 0))


def domain_of(host: ColumnOrName) -> Column:
    """Extract the domain, defined as the last two labels of the host."""
    return substring_index(host, ".", -2)


def resource_of(url: ColumnOrName) -> Column:
    """Strip the query string and fragment from a URL; null if it has no host."""
    base_url = substring_index(substring_index(url, "?", 1), "#", 1)
    return when(as_column(url).rlike(_HOST_PATTERN), base_url)


def endpoint_of(url: ColumnOrName) -> Column:
    """Return host and path, with numeric path segments replaced by `{n}`; null without a host."""
    path = regexp_replace(
        regexp_extract(url, _PATH_PATTERN, 1), _NUMERIC_SEGMENT_PATTERN, "/{n}"
    )
    return concat(host_of(url), lit("/"), substr(path, lit(2)))


def is_secure(url: ColumnOrName) -> Column:
    """Check whether the URL scheme is https (case-insensitive)."""
    return as_column(url).rlike(r"\A(?i:https)://")


def media_type_of(mime_type: ColumnOrName) -> Column:
    """Extract the lowercase media type without parameters; an empty string if unknown."""
    return coalesce(lower(trim(substring_index(mime_type, ";", 1))), lit(""))


def in_status_class(status: ColumnOrName, base: int) -> Column:
    """Check whether the status is in the class starting at `base`, e.g. 400 for 4xx."""
    return as_column(status).between(base, base + 99)


def is_error(status: ColumnOrName) -> Column:
    """Check whether the status is a client (4xx) or server (5xx) error."""
    return as_column(status).between(400, 599)


def is_server_failure(status: ColumnOrName) -> Column:
    """Check whether the server returned an error (5xx) or did not respond (0)."""
    return (as_column(status) == 0) | in_status_class(status, 500)
