"""Extract archive links from the publisher's download listings."""

from pyspark.sql import DataFrame

from firmbook.functions.cases import literal
from firmbook.sources import delivery_log
from firmbook.sources.records import MONTH_FROM_PATH_SQL

LISTING_NAME = "index.html"
DOWNLOAD_SITE = "https://registry.example/drops/"

# Splits a URI reference per RFC 3986; each component keeps its delimiters.
_URI_PATTERN = r"(?s)\A([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(.*)"
_URI_PARTS = ("scheme", "authority", "path", "rest")


def _split_uri(uri: str) -> str:
    parts = (
        f"regexp_extract({uri}, r'{_URI_PATTERN}', {group}) AS {name}"
        for group, name in enumerate(_URI_PARTS, 1)
    )
    return f"struct({', '.join(parts)})"


def _remove_dot_segments(path: str) -> str:
    segments = rf"split(regexp_replace({path}, r'(/\.\.?)\z', '$1/'), '/')"
    merge_expr = """CASE segment
        WHEN '.' THEN kept
        WHEN '..' THEN slice(kept, 1, greatest(size(kept) - 1, 1))
        ELSE array_append(kept, segment)
    END"""
    normalized_segments = f"aggregate({segments}, CAST(array() AS array<string>), (kept, segment) -> {merge_expr})"
    return f"array_join({normalized_segments}, '/')"


def resolve_links(links: DataFrame) -> DataFrame:
    """Add `url` by resolving the `link` column against the base URL in `address`, per RFC 3986."""
    origin = """CASE
        WHEN target.scheme != '' THEN target.scheme || target.authority
        WHEN target.authority != '' THEN base.scheme || target.authority
        ELSE base.scheme || base.authority
    END"""
    path = r"""CASE
        WHEN target.scheme || target.authority != '' OR target.path LIKE '/%' THEN target.path
        WHEN target.path = '' THEN base.path
        ELSE regexp_replace(base.path, r'[^/]+\z', '') || target.path
    END"""
    url = f"{origin} || {_remove_dot_segments(path)} || target.rest"
    return links.selectExpr(
        "*", f"{_split_uri('address')} AS base", f"{_split_uri('link')} AS target"
    ).selectExpr(*links.columns, f"{url} AS url")


def extract_archive_links(log: DataFrame, base_url: str = DOWNLOAD_SITE) -> DataFrame:
    """Return the distinct ZIP URLs in each month's listings.

    Relative links are resolved against the listing's URL, which is `base_url` plus its path.
    """
    listings = delivery_log.with_file_name(log).filter(f"file_name = '{LISTING_NAME}'")
    links = delivery_log.with_record_text(listings).selectExpr(
        f"{MONTH_FROM_PATH_SQL} AS mes",
        f"{literal(base_url)} || path AS address",
        r"""explode(regexp_extract_all(record_text, r'(?i)href="([^"]+\.zip)"')) AS link""",
    )
    return (
        resolve_links(links)
        .selectExpr("mes", "if(link RLIKE '^(?i)http', link, url) AS url")
        .distinct()
        .selectExpr("*", "substring_index(url, '/', -1) AS file_name")
    )
