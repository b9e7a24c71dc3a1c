"""Column expressions that classify the site's URLs by page type and extract their keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from formguide.site import BASE_URL

_MATCH_PATH_PATTERN = r"/match/([0-9]{1,18})\z"
_LEAGUE_PATH_PATTERN = r"/league/(?!match/)([^/]+)/([0-9]{4})\z"


def _strip_query_string(url: Column) -> Column:
    return F.substring_index(url, "?", 1)


def _key(url: Column, pattern: str, group: int) -> Column:
    return F.nullif(
        F.regexp_extract(_strip_query_string(url), pattern, group), F.lit("")
    )


def kind(url: Column) -> Column:
    """Classify a URL as 'match', 'league', 'sitemap' or 'other' by its suffix, ignoring the query string."""
    path = _strip_query_string(url)
    return (
        F.when(path.rlike(_MATCH_PATH_PATTERN), "match")
        .when(path.rlike(_LEAGUE_PATH_PATTERN), "league")
        .when(path.endswith("/sitemap.xml"), "sitemap")
        .otherwise("other")
    )


def match_id(url: Column) -> Column:
    """Return the id from a match URL, or null for other URLs."""
    return _key(url, _MATCH_PATH_PATTERN, 1).cast("bigint")


def league(url: Column) -> Column:
    """Return the league from a league URL, or null for other URLs."""
    return _key(url, _LEAGUE_PATH_PATTERN, 1)


def season(url: Column) -> Column:
    """Return the season from a league URL, or null for other URLs."""
    return _key(url, _LEAGUE_PATH_PATTERN, 2)


def match_url(match_id_col: Column, base_url: str = BASE_URL) -> Column:
    """Build the page URL for a match id."""
    return F.concat(F.lit(f"{base_url}/match/"), match_id_col.cast("string"))
