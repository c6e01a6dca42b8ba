"""Address and token expressions, evaluated inside the JVM.

The rules follow browser JavaScript string semantics: lengths count UTF-16
code units and whitespace is the ECMAScript set, not Java's.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ECMAScript whitespace as a Java regex class body: tab, LF, VT, FF, CR, space,
# U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000, U+FEFF.
JS_WHITESPACE = r"\t\n\x0B\f\r\x20\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}"

# One or more non-'@' non-space characters, '@', the same, '.', the same; the
# whole string, with no allowance for a trailing newline.
_ADDRESS_PART = rf"[^@{JS_WHITESPACE}]+"
ADDRESS_PATTERN = rf"\A{_ADDRESS_PART}@{_ADDRESS_PART}\.{_ADDRESS_PART}\z"

MAX_ADDRESS_UNITS = 254


def utf16_length(col: Column) -> Column:
    """Length in UTF-16 code units: characters beyond the BMP count twice."""
    return (F.octet_length(F.encode(col, "UTF-16BE")) / 2).cast("long")


def is_valid_email(col: Column | str) -> Column:
    """True for a syntactically valid address, False otherwise (NULL included)."""
    c = F.col(col) if isinstance(col, str) else col
    # A string never has more UTF-16 units than UTF-8 bytes, so the exact
    # count is only needed for the rare long address.
    short = (F.octet_length(c) <= MAX_ADDRESS_UNITS) | (utf16_length(c) <= MAX_ADDRESS_UNITS)
    return F.coalesce(short & c.rlike(ADDRESS_PATTERN), F.lit(False))


def base64url(col: Column) -> Column:
    """Unpadded base64url of the UTF-8 bytes of a string, on one line."""
    # translate maps '+' and '/' to '-' and '_' and deletes '=', CR and LF,
    # since the MIME encoder wraps long output.
    return F.translate(F.base64(F.encode(col, "UTF-8")), "+/=\r\n", "-_")


def unsubscribe_token(campaign_id: Column, email: Column) -> Column:
    """The one-click unsubscribe token of a campaign and address."""
    return base64url(F.concat(campaign_id, F.lit(":"), email))


def unsubscribe_url(base_url: str, campaign_id: Column, email: Column) -> Column:
    return F.concat(F.lit(f"{base_url}?t="), unsubscribe_token(campaign_id, email))


# A token: base64 in either alphabet with optional '=' padding.
_TOKEN_BODY = r"\A[A-Za-z0-9+/_-]+\z"


def decode_token(token: Column) -> Column:
    """Decode a base64 or base64url token into text, or NULL when malformed.

    Bytes are read as UTF-8 with every invalid sequence replaced by U+FFFD.
    """
    body = F.regexp_replace(token, r"=+\z", "")
    pad = F.length(token) - F.length(body)
    n = F.length(body)
    well_formed = (
        body.rlike(_TOKEN_BODY)
        & (n % 4 != 1)
        & ((pad == 0) | (((n + pad) % 4 == 0) & (pad <= 2)))
    )
    padded = F.concat(F.translate(body, "-_", "+/"), F.repeat(F.lit("="), (4 - n % 4) % 4))
    raw = F.unbase64(padded)
    text = F.make_valid_utf8(raw.cast("string"))
    return F.when(token.isNotNull() & well_formed, text)


# The address test as a DuckDB expression over a column named ``email``, for
# cross-checking the jobs in tests.
VALID_EMAIL_DUCKDB = (
    "coalesce(length(email) + length(regexp_replace(email, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')) <= 254"
    " AND regexp_full_match(email, '[^@\\t\\n\\x0B\\f\\r \\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}"
    "\\x{202F}\\x{205F}\\x{3000}\\x{FEFF}]+@[^@\\t\\n\\x0B\\f\\r \\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}"
    "\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x{FEFF}]+\\.[^@\\t\\n\\x0B\\f\\r \\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x{FEFF}]+'), false)"
)
