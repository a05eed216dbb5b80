"""Extract URL and path components using string operations, so malformed URLs are also handled."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lower,
    regexp_extract,
    regexp_replace,
    substr,
    substring_index,
)


def last_path_segment(path: Column | str) -> Column:
    """Return the file name of a path or URL: everything after the last '/'."""
    return substring_index(path, "/", -1)


def url_host(url: Column | str) -> Column:
    """Extract the lowercase host between the first '://' and the next '/', '?' or '#'; ``''`` if there is no '://'."""
    return lower(regexp_extract(url, "://([^/?#]*)", 1))


def url_address(url: Column | str) -> Column:
    """Normalize a URL: lowercase the host and strip the HTTP(S) scheme, fragment and leading 'www.'."""
    stripped_url = regexp_replace(substring_index(url, "#", 1), "(?i)^https?://", "")
    host = substring_index(stripped_url, "/", 1)
    return concat(
        regexp_replace(lower(host), r"^www\.", ""),
        substr(stripped_url, length(host) + 1),
    )
