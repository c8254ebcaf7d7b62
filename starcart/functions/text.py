"""Cleaning and normalization rules for strings sent by web analytics tags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from starcart.functions.numbers import to_decimal

# Placeholder that the export writes when it redacts a rare value.
REDACTED_VALUE = "<Other>"
# Browser names that desktop sessions report as their device model.
BROWSERS = ("Chrome", "Safari", "Edge", "Firefox")

# The URL scheme and suffix, which are stripped because they do not identify the page.
_URL_SCHEME_PATTERN = r"^https?://(www\.)?"
_URL_SUFFIX_PATTERN = r"(?s)(?<!/)/++\z|\\.+"

# Matches the characters of an order ID that passed through a floating-point column upstream.
_NUMERIC_ORDER_ID_PATTERN = r"^[0-9eE.+]+\z"


def blank_as_null(text: Column | str, *placeholders: str) -> Column:
    """Replace empty strings and `placeholders` with null. Whitespace is not trimmed."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(~text.isin("", *placeholders), text)


def canonical_url(url: Column) -> Column:
    """Normalize a URL: lowercase it and strip the scheme, `www.`, query string and trailing slashes.

    A backslash and everything after it are dropped; fragments are preserved. Empty strings become null.
    """
    base_url = F.substring_index(F.regexp_replace(url, _URL_SCHEME_PATTERN, ""), "?", 1)
    return F.when(
        url != "", F.lower(F.regexp_replace(base_url, _URL_SUFFIX_PATTERN, ""))
    )


def order_id(transaction_id: Column) -> Column:
    """Normalize an order ID: `3.0100007E7`, `30100007.0` and `0030100007` all become `30100007`.

    Returns null for blank strings, and for numeric-looking strings that are unparseable or exceed 38 digits.
    Any other string is returned unchanged.
    """
    numeric_id = to_decimal(transaction_id, DecimalType(38, 0)).cast("string")
    return F.when(transaction_id.rlike(_NUMERIC_ORDER_ID_PATTERN), numeric_id).when(
        F.trim(transaction_id) != "", transaction_id
    )


def device_profile(device: Column, platform: Column) -> dict[str, Column]:
    """Return the eight attributes that identify a device, keyed by name, with placeholders replaced by null."""
    os_name = blank_as_null(device["operating_system"], REDACTED_VALUE, "Web")
    web_info = device["web_info"]
    return {
        "tipo": blank_as_null(device["category"]),
        "sistema_operativo": F.when(F.lower(os_name) == "macintosh", "macOS").otherwise(
            os_name
        ),
        "navegador": blank_as_null(web_info["browser"], REDACTED_VALUE),
        "canal": blank_as_null(platform),
        "canal_nombre": blank_as_null(
            F.substring_index(web_info["browser_version"], ".", 1)
        ),
        "brand": blank_as_null(device["mobile_brand_name"], REDACTED_VALUE),
        "model": blank_as_null(device["mobile_model_name"], REDACTED_VALUE, *BROWSERS),
        "idioma": F.lower(blank_as_null(device["language"], REDACTED_VALUE)).substr(
            1, 2
        ),
    }
