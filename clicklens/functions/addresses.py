"""Extract pages, hosts and search phrases from URLs, which are often malformed."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_REPLACEMENT_CHARACTER = "�"


def _null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def page_of(address: Column | str) -> Column:
    """Return the URL without its query string and fragment, or null if the result is empty."""
    return _null_if_empty(F.substring_index(F.substring_index(address, "#", 1), "?", 1))


def is_home_page(page: Column) -> Column:
    """Return whether the first ``://`` is followed only by a host and an optional trailing slash."""
    return page.rlike(r"(?s)\A(?>.*?://)[^/]+/?\z")


def host_of(address: Column | str) -> Column:
    """Return the ASCII-lowercased host without its port or leading ``www.``, or null if there is no host."""
    host = F.regexp_extract(address, r"://(?:[wW]{3}\.)?([^/?#:]*)", 1)
    # lower() also changes non-ASCII letters, so use it only to detect the few hosts that need the slow translate().
    lowercased = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return _null_if_empty(F.when(F.lower(host) == host, host).otherwise(lowercased))


def query_parameter(address: Column | str, name: str) -> Column:
    """Return the URL-encoded value of the first query parameter called ``name``, or an empty string if absent."""
    query = F.regexp_extract(F.substring_index(address, "#", 1), r"(?s)\?(.*)", 1)
    return F.regexp_extract(query, rf"(?:\A|&)\Q{name}\E=([^&]*)", 1)


def strict_url_decode(encoded: Column) -> Column:
    """Decode form-encoded text once, returning null for malformed percent escapes or invalid UTF-8.

    Spark's decoder replaces invalid bytes with U+FFFD. To detect them, mask any U+FFFD already in
    the input and check whether decoding introduces new ones.
    """
    masked = F.regexp_replace(encoded, f"(?i)%EF%BF%BD|{_REPLACEMENT_CHARACTER}", "_")
    is_valid = ~encoded.rlike(r"%(?![0-9A-Fa-f]{2})") & ~F.try_url_decode(
        masked
    ).contains(_REPLACEMENT_CHARACTER)
    return F.when(is_valid, F.try_url_decode(encoded))


def normalize_phrase(text: Column) -> Column:
    """Lowercase the text, collapse repeated spaces and trim it. Return null if the result is empty."""
    return _null_if_empty(F.trim(F.regexp_replace(F.lower(text), " {2,}", " ")))
