"""Column expressions for parsing and normalizing URLs."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Query parameters that track the traffic source and do not affect which page is served.
TRACKING_PARAMETERS = r"(?i)^(utm_[a-z]+|fbclid|gclid|msclkid)(=|$)"

_URL_PARTS_REGEX = r"(?s)\A(.*?)://([^/?#]*)([^?#]*)\??([^#]*)"


def _part(url: Column, group_index: int) -> Column:
    return F.coalesce(
        F.regexp_extract(url.cast("string"), _URL_PARTS_REGEX, group_index), F.lit("")
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to the next ``/``, ``?`` or ``#``.

    Returns an empty string if the URL is null or does not contain ``://``.
    """
    return ascii_lower(_part(url, 2))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host to the next ``?`` or ``#``.

    Returns an empty string if the URL is null or does not contain ``://``.
    """
    return _part(url, 3)


def _build_url(scheme: Column, host: Column, path: Column, query: Column) -> Column:
    base_url = F.concat(
        scheme, F.lit("://"), host, F.when(path == "", "/").otherwise(path)
    )
    return F.concat_ws("?", base_url, F.nullif(query, F.lit("")))


def normalize_url(url: Column) -> Column:
    """Normalize a URL so that equivalent URLs compare equal. Returns null if it has no host.

    Removes the user info, default port, trailing dot in the host, tracking parameters and fragment.
    """
    host = F.regexp_replace(extract_host(url), r"(?s)\A.*@|\.?(:80|:443)?\z", "")
    query_params = F.filter(
        F.split(_part(url, 4), "&"), lambda param: ~param.rlike(TRACKING_PARAMETERS)
    )
    scheme = ascii_lower(F.trim(_part(url, 1)))
    query = F.array_join(query_params, "&")
    return F.when(host != "", _build_url(scheme, host, extract_path(url), query))


def infer_redirect_target(url: Column) -> Column:
    """Infer the redirect target of a normalized URL from common server conventions.

    The target uses HTTPS and drops any ``www.`` or ``m.`` prefix, trailing slash and index page.
    """
    host = F.regexp_replace(_part(url, 2), r"\A(www|m)\.(?=.*\.)", "")
    path = F.regexp_replace(extract_path(url), r"/(index\.(html?|php))?\z", "")
    return F.when(
        url.rlike(r"\Ahttps?://"), _build_url(F.lit("https"), host, path, _part(url, 4))
    )
