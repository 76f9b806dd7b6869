"""Format-preserving pseudonymisation of PII, using only DataFrame functions.

Each value is matched by regex, validated, and mapped to a valid value of the same format by a keyed
permutation (:mod:`voltmart.llm.feistel`). The mapping is therefore one-to-one and consistent across
documents, and needs neither a lookup table nor a shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltmart.llm.feistel import let, permute

Permutation = Callable[[Column, Column], Column]

# The 73,049 days from 1900 through 2099, encoded as a two-digit mixed-radix number.
FIRST_DAY, DAY_RADICES = "1900-01-01", (17, 4297)


@dataclass(frozen=True)
class PiiKind:
    """A kind of PII, with its detection regex and pseudonym function.

    ``pseudonym`` takes a match of ``pattern`` and the keyed permutation, and returns null for an invalid value.
    ``pattern`` must have no capturing groups, and every match must contain a digit or an ``@``.
    """

    name: str
    pattern: str
    pseudonym: Callable[[Column, Permutation], Column]


def _extract_numbers(value: Column, pattern: str = r"\d") -> Column:
    return F.regexp_extract_all(value, F.lit(pattern), 0).cast("array<bigint>")


def _interleave(separators: Column, values: Column) -> Column:
    """Concatenate separators and values alternately into one string, starting with a separator."""
    return F.array_join(
        F.zip_with(separators, values, lambda sep, value: F.concat_ws("", sep, value)),
        "",
    )


def _replace_last_digits(value: Column, digits: Column) -> Column:
    """Replace the last digits of ``value`` with ``digits``, preserving all non-digit characters."""

    def substitute_digits(new_digits: Column) -> Column:
        old_digits = _extract_numbers(value)
        return _interleave(
            F.split(value, r"\d"),
            F.concat(
                F.slice(old_digits, 1, F.size(old_digits) - F.size(new_digits)),
                new_digits,
            ),
        )

    return let(digits, substitute_digits)


def _permute_digits(digits: Column, permuted: Permutation) -> Column:
    return permuted(digits, F.array_repeat(F.lit(10), F.size(digits)))


def _permute_in_ranges(
    numbers: Column, lower_bounds: Column, radices: Column, permuted: Permutation
) -> Column:
    """Permute ``numbers``, keeping each within its own range ``[lower_bound, lower_bound + radix)``."""
    offsets = F.zip_with(numbers, lower_bounds, lambda number, low: number - low)
    return F.zip_with(
        permuted(offsets, radices), lower_bounds, lambda offset, low: offset + low
    )


def _luhn_check_digit(payload: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return F.when(index % 2 == 1, digit).otherwise(
            2 * digit - 9 * F.floor(digit / 5)
        )

    total = F.aggregate(
        F.transform(F.reverse(payload), weight_digit),
        F.lit(0).cast("long"),
        lambda acc, x: acc + x,
    )
    return F.pmod(-total, F.lit(10))


def _pseudonymise_card(value: Column, permuted: Permutation) -> Column:
    """Pseudonymise a card number, keeping the first digit (issuer category) and recomputing the Luhn check digit."""

    def build_pseudonym(digits: Column) -> Column:
        payload = F.concat(
            F.slice(digits, 1, 1),
            _permute_digits(F.slice(digits, 2, F.size(digits) - 2), permuted),
        )
        is_valid = _luhn_check_digit(
            F.slice(digits, 1, F.size(digits) - 1)
        ) == F.element_at(digits, -1)
        return F.when(
            is_valid,
            _replace_last_digits(
                value, let(payload, lambda x: F.array_append(x, _luhn_check_digit(x)))
            ),
        )

    return let(_extract_numbers(value), build_pseudonym)


def _pseudonymise_iban(value: Column, permuted: Permutation) -> Column:
    """Pseudonymise an IBAN, keeping the country code and any letters and recomputing the check digits."""

    def mod97(iban: Column) -> Column:
        characters = F.regexp_extract_all(
            F.concat(F.substring(iban, 5, 64), F.substring(iban, 1, 4)), F.lit(r"\w"), 0
        )
        numbers = F.transform(
            characters, lambda character: F.conv(character, 36, 10).cast("int")
        )
        return F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
        )

    def set_check_digits(iban: Column) -> Column:
        return F.overlay(iban, F.lpad((98 - mod97(iban)).cast("string"), 2, "0"), 3)

    account_digits = _extract_numbers(F.substring(value, 5, 64))
    new_iban = _replace_last_digits(
        F.overlay(value, F.lit("00"), 3), _permute_digits(account_digits, permuted)
    )
    return F.when(
        (mod97(value) == 1) & (F.size(account_digits) >= 6),
        let(new_iban, set_check_digits),
    )


def _pseudonymise_north_american_phone(value: Column, permuted: Permutation) -> Column:
    """Pseudonymise a North American number so that a valid area code or exchange still starts with 2 to 9.

    If either starts with 0 or 1, the value is treated as a phone number only if it has ``+1`` or parentheses.
    """

    def build_pseudonym(digits: Column) -> Column:
        def map_by_position(
            valid_leading: int, invalid_leading: int, default: int
        ) -> Column:
            return F.transform(
                digits,
                lambda digit, i: F.when(~i.isin(0, 3), default)
                .when(digit >= 2, valid_leading)
                .otherwise(invalid_leading),
            )

        lower_bounds = map_by_position(2, 0, 0)
        is_valid = (F.least(digits[0], digits[3]) >= 2) | value.rlike(r"^[+(]")
        return F.when(
            is_valid,
            _replace_last_digits(
                value,
                _permute_in_ranges(
                    digits, lower_bounds, map_by_position(8, 2, 10), permuted
                ),
            ),
        )

    return let(F.slice(_extract_numbers(value), -10, 10), build_pseudonym)


def _pseudonymise_international_phone(value: Column, permuted: Permutation) -> Column:
    """Pseudonymise a phone number, keeping the first two digits (the calling code for most countries)."""
    return _replace_last_digits(
        value, _permute_digits(F.slice(_extract_numbers(value), 3, 15), permuted)
    )


def _pseudonymise_ssn(value: Column, permuted: Permutation) -> Column:
    """Pseudonymise an SSN, keeping it valid: no part is all zeros, and the area is below 900 and not 666."""

    def format_ssn(indices: Column) -> Column:
        return F.format_string(
            "%03d-%02d-%04d",
            indices[0] + 1 + (indices[0] >= 665).cast("int"),
            indices[1] + 1,
            indices[2] + 1,
        )

    def build_pseudonym(parts: Column) -> Column:
        indices = F.array(
            parts[0] - 1 - (parts[0] > 666).cast("int"), parts[1] - 1, parts[2] - 1
        )
        is_valid = (F.array_min(parts) > 0) & (parts[0] != 666) & (parts[0] < 900)
        return F.when(
            is_valid, let(permuted(indices, F.lit([898, 99, 9999])), format_ssn)
        )

    return let(_extract_numbers(value, r"\d+"), build_pseudonym)


def _pseudonymise_ip_address(value: Column, permuted: Permutation) -> Column:
    """Pseudonymise an IPv4 address, keeping the number of digits in each octet."""
    octets = _extract_numbers(value, r"\d+")
    lower_bounds = F.transform(
        octets, lambda octet: F.when(octet < 10, 0).when(octet < 100, 10).otherwise(100)
    )
    radices = F.transform(
        octets,
        lambda octet: F.when(octet < 10, 10).when(octet < 100, 90).otherwise(156),
    )
    new_octets = _permute_in_ranges(octets, lower_bounds, radices, permuted)
    is_valid = (F.array_max(octets) <= 255) & ~value.rlike(r"\b0\d")
    return F.when(is_valid, F.array_join(new_octets.cast("array<string>"), "."))


def _pseudonymise_date(layout: str, value: Column, permuted: Permutation) -> Column:
    """Pseudonymise a date. The same date maps to the same replacement date in every format."""
    start_date, (major_radix, minor_radix) = F.lit(FIRST_DAY).cast("date"), DAY_RADICES
    fields = [letter for letter in dict.fromkeys(layout) if letter.isalpha()]
    parts = _extract_numbers(value, r"\d+")
    year, month, day = (parts[fields.index(letter)] for letter in "yMd")

    def format_date(digits: Column) -> Column:
        date = F.date_add(start_date, (digits[0] * minor_radix + digits[1]).cast("int"))
        template = (
            layout.replace("dd", "%3$02d")
            .replace("MM", "%2$02d")
            .replace("yyyy", "%1$04d")
        )
        return F.format_string(template, F.year(date), F.month(date), F.day(date))

    def build_pseudonym(day_offset: Column) -> Column:
        digits = F.array(F.floor(day_offset / minor_radix), day_offset % minor_radix)
        return F.when(
            day_offset.between(0, major_radix * minor_radix - 1),
            let(permuted(digits, F.lit([major_radix, minor_radix])), format_date),
        )

    return let(
        F.datediff(F.concat_ws("-", year, month, day).try_cast("date"), start_date),
        build_pseudonym,
    )


def _pseudonymise_email(value: Column, permuted: Permutation) -> Column:
    """Map letters to letters and digits to digits, keeping case, punctuation and the top-level domain."""
    prefix, tld = (F.regexp_extract(value, r"(.*)(\.\w+)", group) for group in (1, 2))
    characters = F.regexp_extract_all(prefix, F.lit("[A-Za-z0-9]"), 0)

    def get_ascii_base(character: Column) -> Column:
        return (
            F.when(character <= "9", ord("0"))
            .when(character <= "Z", ord("A"))
            .otherwise(ord("a"))
        )

    offsets = F.transform(
        characters, lambda character: F.ascii(character) - get_ascii_base(character)
    )
    radices = F.transform(
        characters, lambda character: F.when(character <= "9", 10).otherwise(26)
    )
    new_characters = F.zip_with(
        characters,
        permuted(offsets, radices),
        lambda character, offset: F.char(get_ascii_base(character) + offset),
    )
    return F.concat(_interleave(F.split(prefix, "[A-Za-z0-9]"), new_characters), tld)


# If several patterns match at the same position, the first one listed takes precedence.
PII_KINDS = (
    PiiKind(
        "email",
        r"[A-Za-z0-9][\w.+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _pseudonymise_email,
    ),
    PiiKind(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z]{4})?(?: \d{4}){2,7}(?: \d{1,3})?)",
        _pseudonymise_iban,
    ),
    PiiKind(
        "card",
        r"[1-9]\d{3}(?:\d{9,15}|(?: \d{4}){3}|(?:-\d{4}){3}|[ -]\d{6}[ -]\d{5})",
        _pseudonymise_card,
    ),
    PiiKind(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4}",
        _pseudonymise_north_american_phone,
    ),
    PiiKind("phone", r"\+1 ?\d{3} ?\d{3} ?\d{4}", _pseudonymise_north_american_phone),
    PiiKind(
        "phone",
        r"\+[2-9](?:[ -]?\d){7,14}(?![./-]\d)",
        _pseudonymise_international_phone,
    ),
    PiiKind("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymise_ssn),
    PiiKind(
        "ip", r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)", _pseudonymise_ip_address
    ),
    PiiKind("date", r"\d{4}-\d\d-\d\d", partial(_pseudonymise_date, "yyyy-MM-dd")),
    PiiKind("date", r"\d\d/\d\d/\d{4}", partial(_pseudonymise_date, "MM/dd/yyyy")),
    PiiKind("date", r"\d\d\.\d\d\.\d{4}", partial(_pseudonymise_date, "dd.MM.yyyy")),
)


def pseudonymise(
    docs: DataFrame, key: str, kinds: tuple[PiiKind, ...] = PII_KINDS
) -> DataFrame:
    """Replace PII throughout each ``text`` and add ``pii_kinds``, the kind of each replaced value in order.

    Card numbers, IBANs, phone numbers, SSNs, IPv4 addresses, email addresses and dates are replaced with
    valid values of the same format and length. Matches that fail validation, such as a wrong check
    digit or 30 February, are left unchanged. Anyone with access to ``key`` or the query plan can
    reverse the replacement.

    Null and empty texts are unchanged and get an empty ``pii_kinds``. All rows are preserved, including
    duplicates, and empty input returns no rows. An existing ``pii_kinds`` column is overwritten.
    """
    if not key:
        raise ValueError("pseudonyms need a key")
    # A match must not be part of a longer word or number, except that a date may be followed by a time.
    pii_pattern = (
        r"(?<![A-Za-z0-9])(?:"
        + "|".join(kind.pattern for kind in kinds)
        + r")(?!(?!T\d\d:)[A-Za-z0-9])"
    )

    def build_replacement(value: Column) -> Column:
        def try_kind(kind: PiiKind) -> Column:
            pseudonym = kind.pseudonym(
                value, partial(permute, key=key, tweak=kind.name)
            )
            replacement = F.struct(
                F.lit(kind.name).alias("kind"),
                pseudonym.alias("new"),
                value.alias("old"),
            )
            return F.when(value.rlike(f"^(?:{kind.pattern})$"), replacement)

        return F.coalesce(*map(try_kind, kinds))

    def apply_replacements(replacements: Column) -> Column:
        values = F.transform(replacements, lambda x: F.coalesce(x["new"], x["old"]))
        replaced_kinds = F.filter(replacements, lambda x: x["new"].isNotNull())["kind"]
        text = F.when(
            F.size(replaced_kinds) > 0,
            _interleave(F.split("text", pii_pattern), values),
        ).otherwise(F.col("text"))
        return F.struct(text.alias("text"), replaced_kinds.alias("kinds"))

    # Prefilter: most prose has no digit or @, and a single-character check is far cheaper than the full regex.
    may_match = F.col("text").rlike("[0-9@]")
    matches = F.when(
        may_match, F.regexp_extract_all("text", F.lit(pii_pattern), 0)
    ).otherwise(F.array())
    results = docs.withColumn(
        "pii_kinds", let(F.transform(matches, build_replacement), apply_replacements)
    )
    return results.withColumns(
        {"text": F.col("pii_kinds.text"), "pii_kinds": F.col("pii_kinds.kinds")}
    )
