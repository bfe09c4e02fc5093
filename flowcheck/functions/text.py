"""Text normalisation as native Column expressions.

Two forms exist on purpose: ``normalized`` is what every validation comparison
uses (any Unicode white-space run becomes one space), while ``cleaned`` is what
the published tables carry (line breaks and runs of two or more spaces go, a
single inner tab or no-break space survives).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regexes need (?U) so that \s and \W cover Unicode white space and letters.
_WS_RUN = r"(?U)\s+"
_EDGE_WS = r"(?U)^\s+|\s+$"
# Printable ASCII words with single spaces between them: most cells, and nothing to normalise or clean.
_PLAIN = r"^[!-~]++(?: [!-~]++)*+\z"


def normalized(col: Column) -> Column:
    """NULL as '', each Unicode white-space run as one space, trimmed."""
    text = F.coalesce(col, F.lit(""))
    return F.when((text == "") | text.rlike(_PLAIN), text).otherwise(F.trim(F.regexp_replace(text, _WS_RUN, " ")))


def is_blank(col: Column) -> Column:
    return normalized(col) == F.lit("")


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (NULL stays NULL)."""
    return F.regexp_replace(col, _EDGE_WS, "")


def cleaned(col: Column) -> Column:
    """Line-break runs to a space, 2+ white-space runs to one space, then trim."""
    out = F.regexp_replace(col, r"[\r\n]+", " ")
    out = F.regexp_replace(out, r"(?U)\s{2,}", " ")
    return F.when(col.rlike(_PLAIN), col).otherwise(strip_ws(out))


def titled(col: Column) -> Column:
    """Upper-case the first letter of each space-separated word, lower-case the rest."""
    return F.initcap(col)


def slug(col: Column) -> Column:
    """Lower-case; runs of characters other than ASCII letters and digits become '_'; edge '_' removed."""
    out = F.regexp_replace(F.lower(col), r"[^A-Za-z0-9]+", "_")
    return F.regexp_replace(out, r"^_+|_+$", "")


def key_point_standard(cleaned_key_point: Column, boundary_key_point: Column, boundary_slug: Column) -> Column:
    """Published key point: the feed's boundary slug for its boundary point, else the slug."""
    lowered = F.lower(cleaned_key_point)
    return F.when(
        boundary_key_point.isNotNull() & (lowered == F.lower(boundary_key_point)), boundary_slug
    ).otherwise(slug(cleaned_key_point))


def trade_type_standard(cleaned_trade_type: Column) -> Column:
    return F.when(cleaned_trade_type == F.lit("intracanada / export"), F.lit("mixed_intracanada_export")).otherwise(
        slug(cleaned_trade_type)
    )


def product_token(cleaned_product: Column) -> Column:
    """Each white-space character plus any following non-word run becomes '_', case kept."""
    return F.regexp_replace(cleaned_product, r"(?U)\s\W*", "_")


def capacity_basis_standard(cleaned_key_point: Column, boundary_key_point: Column, boundary_slug: Column) -> Column:
    """Capacity basis: lower-case, boundary override, then trim white space and '_' (no slug)."""
    lowered = F.lower(cleaned_key_point)
    overridden = F.when(
        boundary_key_point.isNotNull() & (lowered == F.lower(boundary_key_point)), boundary_slug
    ).otherwise(lowered)
    return F.regexp_replace(overridden, r"(?U)^[\s_]+|[\s_]+$", "")


# The two boilerplate variance sentences that carry no information and publish as NULL.
BOILERPLATE_REASONS = (
    "Capacity can change from month to month because of regulator directives, downstream limits, "
    "curtailments, force majeure and the operating factor of the system",
    "Capacity can change from month to month because of board directives, downstream limits, "
    "curtailments, force majeure and the operating factor of the system",
)


def clean_variance_reason(col: Column) -> Column:
    """Trim; boilerplate to NULL; separators to ', '; upper-case. '' stays ''."""
    trimmed = strip_ws(col)
    return F.when(trimmed.isin(*BOILERPLATE_REASONS), F.lit(None).cast("string")).otherwise(
        F.upper(F.regexp_replace(trimmed, r"(?U)\s*[,;]\s*", ", "))
    )
