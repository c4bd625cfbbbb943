"""Column expressions for parsing and resolving URLs."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)([^#]*)"


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` to `/`, `?` or `#`. Empty if null or missing `://`."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column | str) -> Column:
    """Extract the path, excluding the query and fragment. Empty if `url` is null or missing `://`."""
    return _extract_url_part(url, 2)


def url_address(url: Column | str) -> Column:
    """Normalise a URL to its host, path and query, dropping the scheme and fragment. Null if it has no host."""
    host = F.nullif(url_host(url), F.lit(""))
    return F.concat(
        host,
        F.coalesce(F.nullif(url_path(url), F.lit("")), F.lit("/")),
        _extract_url_part(url, 3),
    )


def resolve_link(base: Column, link: Column) -> Column:
    """Resolve `link` against the `base` URL. The resulting address may still contain dot segments."""
    host = F.nullif(url_host(base), F.lit(""))
    path = F.coalesce(F.nullif(url_path(base), F.lit("")), F.lit("/"))
    link = F.substring_index(link, "#", 1)
    return (
        F.when(link == "", url_address(base))
        .when(
            link.rlike(r"^([a-zA-Z][a-zA-Z0-9+.\-]*:)?//"),
            url_address(F.regexp_replace(link, "^//", "://")),
        )
        .when(link.rlike(r"^[a-zA-Z][a-zA-Z0-9+.\-]*:"), F.lit(None))
        .when(link.startswith("/"), F.concat(host, link))
        .when(link.startswith("?"), F.concat(host, path, link))
        .otherwise(F.concat(host, F.regexp_extract(path, r"(?s)^.*/", 0), link))
    )


def remove_dot_segments(address: Column) -> Column:
    """Resolve `.` and `..` segments in the path of `address`."""
    host_and_path = F.substring_index(address, "?", 1)
    segments = F.split(F.regexp_replace(host_and_path, r"(/\.\.?)\z", "$1/"), "/")

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        return (
            F.when(segment == ".", acc)
            .when(segment == "..", parent)
            .otherwise(F.array_append(acc, segment))
        )

    resolved = F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
    )
    return F.when(
        host_and_path.contains("/."),
        F.concat(resolved, F.substr(address, F.length(host_and_path) + 1)),
    ).otherwise(address)


def _extract_url_part(url: Column | str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _HOST_PATH_QUERY, group), F.lit(""))
