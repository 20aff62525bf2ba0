"""Expressions for manipulating URLs and parsing published file names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    left,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    split,
    substr,
    substring_index,
    when,
)

from fundflow.functions.columns import ColumnOrName, as_column

# Matches a monthly report file name and captures its YYYYMM.
MONTHLY_FILE_PATTERN = r"inf_diario_fi_([0-9]{4}(?:0[1-9]|1[0-2]))\.csv"

# URL components as defined by RFC 3986.
_SCHEME = r"[A-Za-z][A-Za-z0-9+.\-]*:"
_ORIGIN = rf"(?:{_SCHEME})?(?://[^/?#]*)?"
_URL_PARTS_PATTERN = rf"(?s)\A({_ORIGIN})([^?#]*)(.*)"


def file_name_of(url: ColumnOrName) -> Column:
    """Return the part after the last slash, or the whole string if there is no slash."""
    return substring_index(url, "/", -1)


def folder_of(url: ColumnOrName) -> Column:
    """Return the URL up to and including its last slash, or an empty string if there is no slash."""
    return left(url, length(url) - length(file_name_of(url)))


def entry_url(folder_url: ColumnOrName, name: ColumnOrName) -> Column:
    """Build the URL of a directory listing entry from the folder URL and the entry name."""
    return concat(folder_url, name)


def is_csv(name: ColumnOrName) -> Column:
    """Check whether a name or URL ends in ``.csv`` (case-sensitive)."""
    return as_column(name).endswith(".csv")


def file_month(name: ColumnOrName) -> Column:
    """Extract the integer ``YYYYMM`` from a monthly report file name, returning null for any other name."""
    return nullif(
        regexp_extract(name, rf"\A{MONTHLY_FILE_PATTERN}\z", 1), lit("")
    ).cast("int")


def resolve_link(base: ColumnOrName, link: ColumnOrName) -> Column:
    """Resolve a link against the URL of its page. Apply :func:`remove_dot_segments` to the result."""
    base, link = as_column(base), as_column(link)
    origin = regexp_extract(base, _URL_PARTS_PATTERN, 1)
    path = regexp_extract(base, _URL_PARTS_PATTERN, 2)
    prefix = (
        when(link.rlike(rf"\A{_SCHEME}"), "")
        .when(link.startswith("//"), regexp_extract(base, rf"\A{_SCHEME}", 0))
        .when(link.startswith("/"), origin)
        .when(link.startswith("?"), concat(origin, path))
        .when(link.startswith("#") | (link == ""), substring_index(base, "#", 1))
        .when(base.endswith("/") & ~base.contains("?") & ~base.contains("#"), base)
        .when(path == "", concat(origin, lit("/")))
        .otherwise(concat(origin, folder_of(path)))
    )
    return concat(prefix, link)


def remove_dot_segments(url: ColumnOrName) -> Column:
    """Resolve ``.`` and ``..`` segments in the URL path. The query and fragment are unchanged."""
    url = as_column(url)
    origin, path, suffix = (
        regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )

    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == ".", acc)
            .when(segment == "..", left(acc, length(folder_of(acc)) - 1))
            .otherwise(concat(acc, lit("/"), segment))
        )

    # A path ending in a dot segment refers to a directory, so add a trailing slash before splitting.
    segments = split(substr(regexp_replace(path, r"(/\.\.?)\z", "$1/"), lit(2)), "/")
    cleaned_url = concat(origin, aggregate(segments, lit(""), apply_segment), suffix)
    return when(url.contains("/.") & path.startswith("/"), cleaned_url).otherwise(url)
