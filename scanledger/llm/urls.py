"""Column expressions for URL parsing. All components are empty for a null URL or one without ``://``."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    make_valid_utf8,
    nullif,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    substr,
    substring_index,
    translate,
)

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


def host(url: Column) -> Column:
    """Extract the host: the text after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased."""
    return translate(_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column) -> Column:
    """Extract the path: the text after the host up to ``?`` or ``#``."""
    return _part(url, 2)


def domain(url: Column) -> Column:
    """Return the host without userinfo, port or trailing dot."""
    return regexp_replace(substring_index(host(url), "@", -1), r"\.?(:\d*)?\z", "")


def url_key(url: Column) -> Column:
    """Build the SURT-style sort key that web archives use to keep a site's pages adjacent.

    ``https://www.Blog.example.org/a?z=1&b=2#top`` becomes ``org,example,blog)/a?b=2&z=1``.
    """
    labels = split(regexp_replace(domain(url), r"\Awww\.", ""), r"\.")
    base_key = concat(
        array_join(reverse(labels), ","), lit(")/"), substr(path(url), lit(2))
    )
    query = array_join(sort_array(split(_part(url, 3), "&")), "&")
    return concat_ws("?", base_key, nullif(query, lit("")))


def _part(url: Column, group: int) -> Column:
    return regexp_extract(
        coalesce(make_valid_utf8(url), lit("")), _URL_PARTS_PATTERN, group
    )
