"""Format-preserving pseudonymization of PII in text.

Each value is matched by regex, validated, and encoded as an array of mixed-radix symbols. A keyed
Feistel network encrypts the array, and the result is rendered in the original format. A card
number therefore maps to a valid card number and a date to a valid date. The mapping is
deterministic across documents and collision-free, and needs neither a lookup table nor a shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterline.llm.columns import bind

FEISTEL_ROUNDS = 10

# The years 1900 through 2099 span exactly 17 * 4,297 days.
_MIN_DATE = date(1900, 1, 1)
_DAY_RADICES = (17, 4_297)
_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
# One- and two-digit country calling codes are listed explicitly; all others have three digits.
_COUNTRY_CODE = (
    r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3})"
)
_MAILBOX_CHARACTER = r"[\p{IsLatin}0-9._%+-]"
# Country codes keyed by IBAN length (ISO 13616).
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FK|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST",
    26: "IS|TR",
    27: "BI|DJ|FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}


@dataclass(frozen=True)
class PiiFormat:
    """Detection, encoding and rendering rules for one format of a PII type.

    `symbols` encodes a valid value as an array of `(value, radix)` structs. `written` takes the
    original value and replacement numbers within the same radices, and renders them in the
    original format. Formats with the same `kind` share a permutation.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    symbols: Callable[[Column], Column]
    written: Callable[[Column, Column], Column]


def _with_boundaries(pattern: str) -> str:
    """Add lookarounds so a pattern cannot match inside a longer number or an identifier."""
    return (
        rf"(?<![0-9A-Za-z])(?<!\d\.)(?:{pattern})(?!\.\d)(?:(?![0-9A-Za-z])|(?=T\d\d:))"
    )


def _symbol(value: Column, radix: Column | int) -> Column:
    return F.struct(
        value.cast("int").alias("value"), F.lit(radix).cast("int").alias("radix")
    )


def _extract_digits(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(r"\d"), 0).cast("array<int>")


def _decimal_symbols(digits: Column) -> Column:
    return F.transform(digits, lambda digit: _symbol(digit, 10))


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of `pattern` with the corresponding element of `replacements`."""
    segments = F.zip_with(
        F.split(text, pattern),
        replacements.cast("array<string>"),
        lambda segment, replacement: F.concat_ws("", segment, replacement),
    )
    return F.array_join(segments, "")


def _luhn_remainder(digits: Column) -> Column:
    terms = F.transform(
        F.reverse(digits),
        lambda digit, index: F.when(index % 2 == 0, digit)
        .when(digit < 5, digit * 2)
        .otherwise(digit * 2 - 9),
    )
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10


def _render_card(card: Column, values: Column) -> Column:
    payload = F.concat(F.slice(_extract_digits(card), 1, 2), values)
    check_digit = (10 - _luhn_remainder(F.array_append(payload, 0))) % 10
    return _replace_matches(card, r"\d", F.array_append(payload, check_digit))


# Given five digit groups, skip the first if it is not a valid card prefix (e.g. a year).
_GROUPED_CARD_PATTERN = r"(?!(?:[01]\d|2[01])\d\d(?:[ -]\d{4}){4})\d{4}(?:[ -]\d{4}){3}"

# Preserve the first two digits, which identify the card network, and recompute the check digit.
CARD = PiiFormat(
    "card",
    _with_boundaries(
        _GROUPED_CARD_PATTERN + r"|\d{16}|[2-6]\d{12,18}|3\d{3}[ -]\d{6}[ -]\d{4,5}"
    ),
    is_valid=lambda card: (_luhn_remainder(_extract_digits(card)) == 0)
    & ~card.startswith("0"),
    symbols=lambda card: _decimal_symbols(
        F.slice(_extract_digits(card), 3, F.size(_extract_digits(card)) - 3)
    ),
    written=_render_card,
)


def _iban_remainder(iban: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    return F.aggregate(
        F.regexp_extract_all(rotated, F.lit(r"\S"), 0), F.lit(0), update_remainder
    )


def _render_iban(iban: Column, values: Column) -> Column:
    country = F.left(iban, F.lit(2))
    account = _replace_matches(F.substr(iban, F.lit(5)), r"\d", values)
    check_digits = 98 - _iban_remainder(F.concat(country, F.lit("00"), account))
    return F.format_string("%s%02d%s", country, check_digits, account)


def _iban_pattern() -> str:
    """Build a regex that matches each country's exact IBAN length.

    A longer match could include a trailing amount and fail the checksum. Unlisted countries
    require at least 24 characters, which is longer than any card number.
    """
    country_patterns = [
        rf"(?:{codes})..(?: ?[A-Z0-9]){{{n - 4}}}"
        for n, codes in _IBAN_COUNTRIES.items()
    ]
    fallback_pattern = r"....(?: ?[A-Z0-9]{4}){5,7}(?: ?[A-Z0-9]{0,2}\d)?"
    return rf"(?=[A-Z]{{2}}\d\d)(?:{'|'.join([*country_patterns, fallback_pattern])})"


# Preserve the country code and any other letters, and recompute the check digits.
IBAN = PiiFormat(
    "iban",
    _with_boundaries(_iban_pattern()),
    is_valid=lambda iban: (_iban_remainder(iban) == 1) & ~iban.rlike("^..(00|01|99)"),
    symbols=lambda iban: _decimal_symbols(_extract_digits(F.substr(iban, F.lit(5)))),
    written=_render_iban,
)


def _national_part(phone: Column) -> Column:
    return F.regexp_replace(phone, _COUNTRY_CODE, "")


# Match North American numbers and any number with a country code. The country code is preserved.
PHONE = PiiFormat(
    "phone",
    _with_boundaries(
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"
        r"|\+[1-9]\d{0,2}(?: ?\(\d{1,4}\))?(?:[ .-]?\d){6,12}"
    ),
    is_valid=lambda phone: F.size(_extract_digits(phone)).between(9, 15),
    symbols=lambda phone: _decimal_symbols(_extract_digits(_national_part(phone))),
    written=lambda phone, values: F.concat(
        F.regexp_extract(phone, _COUNTRY_CODE, 0),
        _replace_matches(_national_part(phone), r"\d", values),
    ),
)


def _social_security_symbols(number: Column) -> Column:
    area, group, serial = (
        F.split(number, "-")[index].cast("int") for index in range(3)
    )
    area_rank = area - 1 - (area > 666).cast("int")
    return F.array(
        _symbol(area_rank, 898), _symbol(group - 1, 99), _symbol(serial - 1, 9_999)
    )


def _render_social_security(_: Column, values: Column) -> Column:
    area = values[0] + 1 + (values[0] >= 665).cast("int")
    return F.format_string("%03d-%02d-%04d", area, values[1] + 1, values[2] + 1)


# No SSN segment is all zeros, and area numbers 666 and 900-999 are never issued.
SOCIAL_SECURITY = PiiFormat(
    "social_security",
    _with_boundaries(r"\d{3}-\d{2}-\d{4}"),
    is_valid=lambda number: ~number.rlike("^(000|666|9)|-00-|-0000"),
    symbols=_social_security_symbols,
    written=_render_social_security,
)


def _select_by_octet_length(octet: Column, *choices: int) -> Column:
    return F.lit(list(choices))[F.length(octet) - 1]


def _ip_address_symbols(address: Column) -> Column:
    return F.transform(
        F.split(address, r"\."),
        lambda octet: _symbol(
            octet.cast("int") - _select_by_octet_length(octet, 0, 10, 100),
            _select_by_octet_length(octet, 10, 90, 156),
        ),
    )


def _render_ip_address(address: Column, values: Column) -> Column:
    octets = F.zip_with(
        F.split(address, r"\."),
        values,
        lambda octet, value: value + _select_by_octet_length(octet, 0, 10, 100),
    )
    return F.array_join(octets.cast("array<string>"), ".")


# Preserve the number of digits in each octet.
IP_ADDRESS = PiiFormat(
    "ip_address",
    _with_boundaries(r"(?:0|[1-9]\d{0,2})(?:\.(?:0|[1-9]\d{0,2})){3}"),
    is_valid=lambda address: F.array_max(F.split(address, r"\.").cast("array<int>"))
    <= 255,
    symbols=_ip_address_symbols,
    written=_render_ip_address,
)


def _alphabet_start(character: Column) -> Column:
    return (
        F.when(character >= "a", ord("a"))
        .when(character >= "A", ord("A"))
        .otherwise(ord("0"))
    )


def alphanumeric_format(
    kind: str, pattern: str, changing: str, letters: int
) -> PiiFormat:
    """Build a format that pseudonymizes the characters matching the `changing` regex.

    Digits map to digits. Letters keep their case and map to the first `letters` characters of
    the alphabet.
    """

    def extract_chars(value: Column) -> Column:
        return F.regexp_extract_all(value, F.lit(changing), 0)

    def encode_char(character: Column) -> Column:
        radix = F.when(character >= "A", letters).otherwise(10)
        return _symbol(F.ascii(character) - _alphabet_start(character), radix)

    def render(value: Column, offsets: Column) -> Column:
        new_chars = F.zip_with(
            extract_chars(value), offsets, lambda c, n: F.char(_alphabet_start(c) + n)
        )
        return _replace_matches(value, changing, new_chars)

    return PiiFormat(
        kind,
        pattern,
        is_valid=lambda value: F.size(extract_chars(value)) >= 2,
        symbols=lambda value: F.transform(extract_chars(value), encode_char),
        written=render,
    )


# Preserve the top-level domain.
EMAIL = alphanumeric_format(
    "email",
    rf"(?<!{_MAILBOX_CHARACTER}){_MAILBOX_CHARACTER}{{1,64}}+"
    r"@(?:[0-9A-Za-z-]{1,63}\.){1,8}[A-Za-z]{2,24}",
    changing=r"[0-9A-Za-z](?=.*\.)",
    letters=26,
)
# Match long hex strings only after a credential keyword, since most are harmless checksums.
ACCESS_TOKEN = alphanumeric_format(
    "access_token",
    r"""(?i:key|password|secret|token)["']? ?[=:] ?["']?\p{XDigit}{32,128}(?!\p{Alnum})""",
    changing=r"\p{XDigit}(?=\p{XDigit}*\z)",
    letters=6,
)


def date_format(spark_format: str, pattern: str) -> PiiFormat:
    """Build a format for dates from 1900 to 2099 that match the `pattern` regex.

    `spark_format` is the Spark datetime pattern used to parse and render them.
    """
    n_blocks, block_days = _DAY_RADICES

    def to_day_offset(text: Column) -> Column:
        return F.datediff(F.try_to_date(text, spark_format), F.lit(_MIN_DATE))

    return PiiFormat(
        "date",
        _with_boundaries(pattern),
        is_valid=lambda text: to_day_offset(text).between(0, n_blocks * block_days - 1),
        symbols=lambda text: F.array(
            _symbol(to_day_offset(text) / block_days, n_blocks),
            _symbol(to_day_offset(text) % block_days, block_days),
        ),
        written=lambda _, values: F.date_format(
            F.date_add(F.lit(_MIN_DATE), values[0] * block_days + values[1]),
            spark_format,
        ),
    )


FORMATS = (
    EMAIL,
    ACCESS_TOKEN,
    IBAN,
    CARD,
    IP_ADDRESS,
    SOCIAL_SECURITY,
    PHONE,
    date_format("yyyy-MM-dd", r"\d{4}-\d\d-\d\d"),
    date_format("yyyy/MM/dd", r"\d{4}/\d\d/\d\d"),
    date_format("dd.MM.yyyy", r"\d\d\.\d\d\.\d{4}"),
    date_format("MM/dd/yyyy", r"\d\d/\d\d/\d{4}"),
    date_format("dd/MM/yyyy", r"\d\d/\d\d/\d{4}"),
    date_format("MMMM d, yyyy", rf"{_MONTH} [1-9]\d?, \d{{4}}"),
    date_format("d MMMM yyyy", rf"[1-9]\d? {_MONTH} \d{{4}}"),
)


def pseudonymize(
    documents: DataFrame,
    key: str,
    *,
    text: str = "text",
    formats: Sequence[PiiFormat] = FORMATS,
    restore: bool = False,
) -> DataFrame:
    """Pseudonymize valid PII in `text` and add a `replaced` column listing its types in order.

    Matches that fail validation, such as 16 digits with a wrong check digit or 30 February, are
    left unchanged. Null or empty text is also unchanged and gets an empty array. Rows are processed
    independently, other columns pass through, and an existing `replaced` column is overwritten.

    Set `restore` and pass the same key to recover the original values. The one exception is
    `dd/MM/yyyy` dates, whose pseudonyms may be parsed as `MM/dd/yyyy`.

    A digest of `key` is embedded in the query plan, so plans and event logs are as sensitive as
    the key itself.
    """
    if not key:
        raise ValueError("a key is required")
    key_digest = hashlib.sha256(key.encode()).hexdigest()
    pii_pattern = "|".join(dict.fromkeys(f"(?:{fmt.pattern})" for fmt in formats))

    def apply_replacements(replacements: Column) -> Column:
        return F.struct(
            _replace_matches(F.col(text), pii_pattern, replacements["value"]).alias(
                "text"
            ),
            F.array_compact(replacements["kind"]).alias("replaced"),
        )

    replacements = F.transform(
        F.regexp_extract_all(text, F.lit(pii_pattern), 0),
        lambda value: _pseudonymize_value(value, formats, key_digest, restore),
    )
    unchanged = F.struct(F.col(text).alias("text"), F.array().alias("replaced"))
    result = F.when(
        F.col(text).rlike("[0-9@]"), bind(replacements, apply_replacements)
    ).otherwise(unchanged)
    return documents.withColumn("replaced", result).withColumns(
        {text: F.col("replaced.text"), "replaced": F.col("replaced.replaced")}
    )


def feistel_permute(symbols: Column, tweak: Column, inverse: bool = False) -> Column:
    """Apply a Feistel permutation keyed by `tweak` to `(value, radix)` structs; return the values.

    Even and odd indices form the two halves. Each round adds a SHA-256 hash of one half to every
    symbol of the other, modulo that symbol's radix, so it is invertible for any radices.
    """

    def apply_round(state: Column, number: Column) -> Column:
        def shift_symbol(value: Column, index: Column, other_half: Column) -> Column:
            digest = F.sha2(
                F.concat_ws("|", tweak, F.size(state), number, index, other_half), 256
            )
            offset = F.conv(F.left(digest, F.lit(15)), 16, 10).cast("bigint")
            shifted = F.pmod(
                value - offset if inverse else value + offset, symbols[index]["radix"]
            )
            return F.when(index % 2 == number % 2, shifted.cast("int")).otherwise(value)

        fixed_half = F.filter(state, lambda _, index: index % 2 != number % 2).cast(
            "array<string>"
        )
        return bind(
            fixed_half,
            lambda other_half: F.transform(
                state, lambda v, index: shift_symbol(v, index, other_half)
            ),
        )

    rounds = F.lit(sorted(range(FEISTEL_ROUNDS), reverse=inverse))
    return F.aggregate(rounds, symbols["value"], apply_round)


def _pseudonymize_value(
    value: Column, formats: Sequence[PiiFormat], key_digest: str, restore: bool
) -> Column:
    """Pseudonymize `value` with the first format that accepts it; return a `(kind, value)` struct.

    If no format accepts it, `kind` is null and the value is unchanged.
    """

    def build_replacement(format_index: Column) -> Column:
        def dispatch(build_expr: Callable[[PiiFormat], Column]) -> Column:
            return F.coalesce(
                *[
                    F.when(format_index == i, build_expr(fmt))
                    for i, fmt in enumerate(formats)
                ]
            )

        kind = F.get(F.lit([fmt.kind for fmt in formats]), format_index)
        permuted = bind(
            dispatch(lambda fmt: fmt.symbols(value)),
            lambda symbols: feistel_permute(
                symbols, F.concat(F.lit(key_digest), kind), restore
            ),
        )
        pseudonym = bind(
            permuted,
            lambda new_values: dispatch(lambda fmt: fmt.written(value, new_values)),
        )
        return F.struct(kind.alias("kind"), F.coalesce(pseudonym, value).alias("value"))

    candidates = [
        F.when(value.rlike(rf"\A(?:{fmt.pattern})\z"), F.when(fmt.is_valid(value), i))
        for i, fmt in enumerate(formats)
    ]
    return bind(F.coalesce(*candidates), build_replacement)
