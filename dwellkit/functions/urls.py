"""URL privacy scrubbing, host extraction and site categories.

Regex expressions stand in for the browser's URL parser, so the work stays in
the JVM; the rules cover the normalisations the collector relies on (scheme
and host case, default ports, empty path) and nothing else: no punycode,
percent-encoding or dot-segment handling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SCHEME_PREFIX_RE = r"^([A-Za-z][A-Za-z0-9+.\-]*):"
AUTHORITY_RE = r"(?s)^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)"
TRACKABLE_PREFIXES = ("http://", "https://", "//")

# Site categories of the collector: ordered (category, host substrings) rules,
# first match wins, unanchored.  'google.' must be followed by one more
# character, written as a regex; the rest are plain substrings.
SEARCH_GOOGLE_RE = r"(?s)google\.."
CATEGORY_RULES: list[tuple[str, list[str]]] = [
    ("search", ["bing.com", "duckduckgo.com", "search.naver.com", "search.daum.net"]),
    ("sns", ["instagram.com", "facebook.com", "x.com", "twitter.com", "threads.net",
             "linkedin.com", "pinterest.com", "tiktok.com"]),
    ("entertainment", ["youtube.com", "netflix.com", "twitch.tv", "watcha.com", "wavve.com",
                       "tving.com"]),
    ("news", ["news.google.com", "news.naver.com", "media.daum.net", "bbc.com", "nytimes.com",
              "cnn.com"]),
    ("education", [".ac.kr", ".edu", "wikipedia.org", "stackoverflow.com", "github.com"]),
]
OTHER_CATEGORY = "other"
DEFAULT_PORTS = {"http": "80", "https": "443"}


def host_of_url(url: Column) -> Column:
    """Lower-case host of a ``scheme://`` URL, without credentials or port.

    The authority runs from ``//`` to the first ``/``, ``?`` or ``#``;
    everything up to its last ``@`` and a trailing ``:`` with its digits, if any, are removed.
    URLs without ``scheme://`` (``//host``, ``about:blank``, null) give ''.
    """
    authority = F.regexp_extract(F.coalesce(url, F.lit("")), AUTHORITY_RE, 1)
    no_user = F.regexp_replace(authority, r"(?s)^.*@", "")
    return F.lower(F.regexp_replace(no_user, r":[0-9]*$", ""))


def scrub_url(url: Column) -> Column:
    """Remove query and fragment and normalise scheme, host and default port.

    Text without a ``scheme:`` prefix, or an http(s) URL without ``//`` and a
    host, is returned unchanged; null becomes ''.  Only prefix-anchored
    patterns touch the whole URL, so long URLs cost little.
    """
    src = F.coalesce(url, F.lit(""))
    scheme_raw = F.regexp_extract(src, SCHEME_PREFIX_RE, 1)
    has_scheme = scheme_raw != ""
    cut = F.regexp_extract(src, r"^[^?#]*", 0)
    scheme = F.lower(scheme_raw)
    rest = F.substr(cut, F.length(scheme_raw) + F.lit(2))
    is_web = scheme.isin(list(DEFAULT_PORTS))
    authority = F.regexp_extract(rest, r"^//([^/]*)", 1)
    path = F.substr(rest, F.length(authority) + F.lit(3))
    userinfo = F.regexp_extract(authority, r"(?s)^(.*@)", 1)
    hostport = F.substring_index(authority, "@", -1)
    host = F.regexp_replace(hostport, r":[0-9]*$", "")
    port = F.regexp_extract(hostport, r":([0-9]*)$", 1)
    default_port = F.when(scheme == "https", F.lit(DEFAULT_PORTS["https"])) \
        .otherwise(F.lit(DEFAULT_PORTS["http"]))
    port_part = F.when((port == "") | (port == default_port), F.lit("")) \
        .otherwise(F.concat(F.lit(":"), port))
    web_ok = rest.startswith("//") & (host != "")
    web = F.concat(scheme, F.lit("://"), userinfo, F.lower(host), port_part,
                   F.when(path == "", F.lit("/")).otherwise(path))
    return (F.when(~has_scheme, src)
            .when(is_web & web_ok, web)
            .when(is_web, src)
            .otherwise(F.concat(scheme, F.lit(":"), rest)))


def site_category(host: Column, rules: Sequence[tuple[str, Sequence[str]]] | None = None,
                  default: str = OTHER_CATEGORY) -> Column:
    """Category of a host by ordered substring rules; the first match wins.

    With the default rules, 'google.' plus one more character is searched
    before the plain substrings of the search rule.
    """
    h = F.coalesce(host, F.lit(""))
    expr = None
    for category, needles in (rules if rules is not None else CATEGORY_RULES):
        cond = None
        if rules is None and category == "search":
            cond = h.rlike(SEARCH_GOOGLE_RE)
        for needle in needles:
            c = h.contains(needle)
            cond = c if cond is None else (cond | c)
        if cond is None:
            continue
        expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def is_trackable(url: Column, prefixes: Sequence[str] = TRACKABLE_PREFIXES) -> Column:
    """True when the URL starts (case-sensitively) with a web or ``//`` prefix."""
    cond = None
    for p in prefixes:
        c = url.startswith(p)
        cond = c if cond is None else (cond | c)
    return F.coalesce(cond, F.lit(False))
