"""0/1 codes of the categorical page attributes.

Only the exact spellings are codes: ``complete``/``incomplete``,
``yes``/``no`` and ``bad``/``good``.  Anything else, other case, padding or
null included, has no code (null), so it can be reported rather than fail.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHO_IS_CODES = {"complete": 1, "incomplete": 0}
HTTPS_CODES = {"yes": 1, "no": 0}
LABEL_CODES = {"bad": 1, "good": 0}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode(value: Column | str, mapping: dict[str, int]) -> Column:
    """Exact-match code of ``value``; null outside the mapping."""
    v = _col(value)
    expr = None
    for text, code in mapping.items():
        expr = (F.when(v == F.lit(text), F.lit(code)) if expr is None
                else expr.when(v == F.lit(text), F.lit(code)))
    return expr.otherwise(F.lit(None)).cast("int")


def encode_strict(value: Column | str, mapping: dict[str, int], name: str) -> Column:
    """Like ``encode`` but fails the job on a value outside the mapping."""
    coded = encode(value, mapping)
    return F.when(coded.isNotNull(), coded).otherwise(
        F.raise_error(F.concat(F.lit(f"cannot encode {name}: "),
                               F.coalesce(_col(value), F.lit("<null>"))))).cast("int")


def gov_flag(tld: Column | str) -> Column:
    """1 when the stored suffix is exactly ``gov``, else 0 (null included)."""
    return _col(tld).eqNullSafe(F.lit("gov")).cast("int")
