"""Column expressions that extract scripts, labels, titles and sitemap entries from page markup.

The patterns use possessive quantifiers and atomic groups to avoid backtracking and recursion on long pages.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from formguide.functions.text import decode_entities

# Month names used in page titles, lowercased.
_MONTHS = "january february march april may june july august september october november december".split()

# One token inside a start tag. A quoted value is a single token because it may contain '>'.
_TAG_BODY_TOKEN = r"""(?>=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])"""
_ANY_TAG = rf"</?[A-Za-z]{_TAG_BODY_TOKEN}*+>"
_COMMENT = r"<!--(?s:.*?)-->"


def _element_pattern(tag: str, attribute_pattern: str = "") -> str:
    """Build a regex that matches a closed element and captures its content as group 1."""
    name_pattern = rf"(?i:{tag})(?=[\s/>])"
    attribute_filter = (
        rf"(?:(?!{attribute_pattern}){_TAG_BODY_TOKEN})*+{attribute_pattern}"
        if attribute_pattern
        else ""
    )
    return rf"<{name_pattern}{attribute_filter}{_TAG_BODY_TOKEN}*+>((?>[^<]+|<(?!/{name_pattern}))*+)</{name_pattern}[^>]*+>"


def _extract_contents(page: Column, pattern: str) -> Column:
    return F.regexp_extract_all(page, F.lit(pattern), 1)


def plain_text(content: Column) -> Column:
    """Strip inner tags from an element's content and decode HTML entities."""
    return decode_entities(F.regexp_replace(content, _ANY_TAG, ""))


def scripts(page: Column) -> Column:
    """Extract the contents of a page's closed script elements. Each HTML comment yields an empty string."""
    return _extract_contents(page, f"{_COMMENT}|{_element_pattern('script')}")


def strip_scripts_and_comments(page: Column) -> Column:
    """Remove scripts and comments, whose contents could be mistaken for markup."""
    return F.regexp_replace(page, f"{_COMMENT}|{_element_pattern('script')}", "")


def extract_title(page: Column) -> Column:
    """Return the content of the first title element, or null if there is none."""
    return F.get(_extract_contents(page, _element_pattern("title")), 0)


def extract_label(page: Column, target_id: str) -> Column:
    """Return the content of the last label whose ``for`` attribute is ``target_id``, or '' if there is none."""
    escaped_id = re.escape(target_id)
    attribute_pattern = rf"""(?<=[\s"'])(?i:for)\s*+=\s*+(?:"{escaped_id}"|'{escaped_id}'|{escaped_id}(?=[\s>]))"""
    last_label = F.try_element_at(
        _extract_contents(page, _element_pattern("label", attribute_pattern)), F.lit(-1)
    )
    return F.coalesce(last_label, F.lit(""))


def title_date(title: Column) -> Column:
    """Parse the date in a title's first parentheses, e.g. '(August 8 2015)'. Return null if there is none."""
    pattern = r"\A[^()]*+\(([A-Za-z]++) ++([0-9]{1,2}) ++((?!0000)[0-9]{4})\)"
    month, day, year = (F.regexp_extract(title, pattern, group) for group in (1, 2, 3))
    month_number = F.array_position(F.lit(_MONTHS), F.lower(month)).cast("string")
    return F.concat_ws("-", year, month_number, day).try_cast("date")


def sitemap_locations(page: Column) -> Column:
    """Extract trimmed URLs from a sitemap's closed loc elements, ignoring any inside comments."""
    page = F.regexp_replace(
        F.regexp_replace(page, _COMMENT, ""), "(?i)&#(?:0*47|x0*2f);", "/"
    )
    urls = _extract_contents(
        page, r"<loc(?:\s[^>]*+)?>(?:\s*+<!\[CDATA\[)?([^<]*?)(?:]]>\s*+)?</loc\s*+>"
    )
    return F.transform(urls, lambda url: F.btrim(url, F.lit(" \t\r\n\f")))
