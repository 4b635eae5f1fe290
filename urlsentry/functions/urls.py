"""URL splitting, host extraction and the URL-to-words cleaning.

The split follows ``urllib.parse.urlparse``: optional scheme, authority after
``//``, path, ``;params`` of a last segment without ``/``, query and fragment.
Built on ``regexp_extract`` so it runs inside whole-stage codegen and
tolerates malformed URLs (spaces, underscores, odd schemes, no scheme).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Five groups: authority, path, params, query, fragment.
URL_PARTS_PATTERN = (
    r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://([^/?#]*))?([^?#]*?)"
    r"(?:;([^/?#]*))?(?:\?([^#]*))?(?:#(.*))?$"
)
URL_PART_NAMES = ("authority", "path", "params", "query", "fragment")

# Characters the URL cleaning turns into spaces: ? \ . ; / '
URL_TEXT_SEPARATORS = "?\\.;/'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_part(url: Column | str, name: str) -> Column:
    """One part of the URL; a missing part is the empty string, never null."""
    idx = URL_PART_NAMES.index(name) + 1
    return F.regexp_extract(F.coalesce(_col(url), F.lit("")), URL_PARTS_PATTERN, idx)


def url_parts(url: Column | str) -> list[Column]:
    return [url_part(url, n).alias(n) for n in URL_PART_NAMES]


def host_of(authority: Column | str) -> Column:
    """Lower-cased host: the authority after the last ``@`` and before ``:``."""
    a = _col(authority)
    return F.lower(F.substring_index(F.substring_index(a, "@", -1), ":", 1))


def url_text(authority: Column | str, path: Column | str, params: Column | str,
             query: Column | str, fragment: Column | str,
             suffix: Column | str) -> Column:
    """URL words for the text score.

    With no public suffix the text is empty.  Otherwise every occurrence of the
    suffix and then of ``www`` in the authority becomes a space, the five parts
    are joined by single spaces (empty parts kept), and each of ``? \\ . ; / '``
    becomes a space.  Nothing is trimmed or case-folded.
    """
    sfx = _col(suffix)
    auth = F.replace(F.replace(_col(authority), sfx, F.lit(" ")), F.lit("www"), F.lit(" "))
    joined = F.concat_ws(" ", auth, _col(path), _col(params), _col(query), _col(fragment))
    cleaned = F.translate(joined, URL_TEXT_SEPARATORS, " " * len(URL_TEXT_SEPARATORS))
    return F.when(sfx.isNull(), F.lit("")).otherwise(cleaned)


def first_token(text: Column | str) -> Column:
    """First maximal run of non-space characters, null when there is none."""
    return F.nullif(F.regexp_extract(F.coalesce(_col(text), F.lit("")), r"\S+", 0), F.lit(""))


def last_label(value: Column | str) -> Column:
    """Text after the last dot (all of it when there is no dot)."""
    return F.substring_index(_col(value), ".", -1)


def first_label(value: Column | str) -> Column:
    """Text before the first dot (all of it when there is no dot)."""
    return F.substring_index(_col(value), ".", 1)
