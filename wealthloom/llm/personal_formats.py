"""PII formats: how each is detected, validated, and encoded to and decoded from digits.

A pattern matches only the format, and pseudonyms are format-preserving. Validation is a separate
check that pseudonyms also pass. This is what makes pseudonymisation reversible.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_position,
    array_repeat,
    ceil,
    concat,
    concat_ws,
    conv,
    dayofmonth,
    decode,
    element_at,
    floor,
    format_string,
    from_json,
    lit,
    lower,
    lpad,
    month,
    overlay,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    split,
    substr,
    substring,
    substring_index,
    transform,
    unhex,
    when,
    zip_with,
)

from wealthloom.llm.feistel import let

# The maximum number of characters that any pattern can match.
MAX_VALUE_LENGTH = 601

# IBAN country codes, keyed by the IBAN length registered under ISO 13616.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}

# The first and last character of each range. Email characters are permuted within their range.
_ALPHABETS = "09 AZ az ÀÖ ØÞ àö øþ Āſ ƀɏ ΑΡ ΣΩ αρ σω ЀЏ АЯ ая ѐџ Ḁỿ".split()


class Format(ABC):
    """A one-to-one mapping between the valid values of one PII type and digit sequences.

    ``patterns`` are listed in order of precedence, and each has at most one match at any position.
    ``inner_blank`` matches every space that can occur inside a value.
    """

    name: str
    patterns: Sequence[str]
    inner_blank = "(?!)"

    def is_valid(self, value: Column) -> Column:
        """Return whether a pattern match is a valid value of this type."""
        return lit(True)

    @abstractmethod
    def digits(self, value: Column) -> Column:
        """Return the part of the value to permute, as an array of digits."""

    def radices(self, value: Column) -> Column:
        """Return the radix of each of the ``digits``."""
        return array_repeat(lit(10), size(self.digits(value)))

    def block(self, value: Column) -> Column:
        """Return the number of ``digits`` that are guaranteed to belong to the value."""
        return size(self.digits(value))

    def tweak(self, value: Column) -> Column:
        """Return the cipher tweak: the preserved part, if any, that selects the permutation."""
        return lit("")

    @abstractmethod
    def render(self, value: Column, digits: Column) -> Column:
        """Replace the value's digits with ``digits``, preserving its formatting."""


class Card(Format):
    """A payment card number that passes the Luhn check. The two-digit network prefix is preserved.

    So is the Luhn checksum of each group of four digits. Next to another such group, a pseudonym
    therefore has exactly the same valid matches as its original.
    """

    name = "card"
    # No network starts with 00 to 21, so such a group before four others is a year or an amount.
    patterns = [
        r"\d{13,19}|\d{4}[ -]\d{6}[ -]\d{4,5}|\d{4}(?:-\d{4}){3}",
        r"(?!(?:[01]\d|2[01])\d\d(?:[ -]\d{4}){4})\d{4}(?:[ -]\d{4}){3}",
    ]
    inner_blank = r"(?<=(?<!\d)\d{4,6}) (?=\d{4,6}(?!\d))"

    def is_valid(self, value: Column) -> Column:
        return self._luhn_sum(_extract_digits(value)) % 10 == 0

    def digits(self, value: Column) -> Column:
        reversed_digits = reverse(substr(_extract_digits(value), lit(3)))
        return F.filter(_to_digit_array(reversed_digits), lambda _, i: i % 4 != 0)

    def tweak(self, value: Column) -> Column:
        return substring(value, 1, 2)

    def render(self, value: Column, digits: Column) -> Column:
        def append_check_digit(old: Column, new: Column) -> Column:
            old, new = reverse(old), reverse(new)
            checksum_diff = self._luhn_sum(old) - self._luhn_sum(concat(new, lit("0")))
            check_digit = pmod(checksum_diff, lit(10))
            return concat(new, check_digit.cast("string"))

        # Groups are counted from the right, so both digit strings are split in reverse.
        old_groups = regexp_extract_all(
            reverse(_extract_digits(value)), lit(".{1,4}"), 0
        )
        payload = concat(_join_as_string(digits), reverse(self.tweak(value)))
        new_groups = regexp_extract_all(payload, lit(".{1,3}"), 0)
        num_groups = ceil((_digit_count(value) - 2) / 4)
        groups = F.slice(
            zip_with(old_groups, new_groups, append_check_digit), 1, num_groups
        )
        suffix = right(array_join(reverse(groups), ""), _digit_count(value) - 2)
        return _apply_layout(value, concat(self.tweak(value), suffix))

    @staticmethod
    def _luhn_sum(digit_string: Column) -> Column:
        def luhn_term(digit: Column, position: Column) -> Column:
            doubled = 2 * digit - when(digit > 4, 9).otherwise(0)
            return when(position % 2 == 1, doubled).otherwise(digit)

        terms = transform(reverse(_to_digit_array(digit_string)), luhn_term)
        return aggregate(terms, lit(0), lambda acc, x: acc + x)


class Iban(Format):
    """An IBAN of its country's length that passes the mod-97 check. Letters are preserved."""

    name = "iban"
    patterns = [
        r"(?=[A-Z]{2}\d\d)(?:"
        + "|".join(
            rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
            for length, countries in _IBAN_COUNTRIES.items()
        )
        + ")"
    ]
    inner_blank = r"(?<=[A-Z]{2}\d\d[A-Z\d ]{0,56}) (?=[A-Z\d])"

    def is_valid(self, value: Column) -> Column:
        return (_digit_count(value) > 3) & (
            substring(value, 3, 2) == self._check_digits(value)
        )

    def digits(self, value: Column) -> Column:
        return _to_digit_array(substr(_extract_digits(value), lit(3)))

    def tweak(self, value: Column) -> Column:
        return substring(value, 1, 2)

    def render(self, value: Column, digits: Column) -> Column:
        with_zero_checksum = _apply_layout(
            value, concat(lit("00"), _join_as_string(digits))
        )
        return let(
            with_zero_checksum, lambda iban: overlay(iban, self._check_digits(iban), 3)
        )

    @staticmethod
    def _check_digits(value: Column) -> Column:
        def mod97_step(remainder: Column, character: Column) -> Column:
            return (
                concat(remainder.cast("string"), conv(character, 36, 10)).cast("int")
                % 97
            )

        rotated = concat(substr(value, lit(5)), substring(value, 1, 2), lit("00"))
        remainder = aggregate(split(replace(rotated, lit(" ")), ""), lit(0), mod97_step)
        return format_string("%02d", 98 - remainder)


class SocialSecurityNumber(Format):
    """An SSN that could be issued: area 001 to 899 except 666, and a non-zero group and serial."""

    name = "ssn"
    patterns = [r"\d{3}-\d\d-\d{4}"]

    def is_valid(self, value: Column) -> Column:
        return ~value.rlike(r"^(000|666|9)|-00-|-0000$")

    def digits(self, value: Column) -> Column:
        part = split(value, "-").cast("array<int>")
        return array(
            part[0] - when(part[0] > 666, 2).otherwise(1), part[1] - 1, part[2] - 1
        )

    def radices(self, value: Column) -> Column:
        return lit([898, 99, 9999])

    def render(self, value: Column, digits: Column) -> Column:
        area = digits[0] + when(digits[0] >= 665, 2).otherwise(1)
        return format_string("%03d-%02d-%04d", area, digits[1] + 1, digits[2] + 1)


class Phone(Format):
    """An international phone number: a plus and 8 to 15 digits. The country code is preserved.

    It has no end delimiter, so it greedily matches all following groups not part of another value.
    Digits beyond the eighth do not affect earlier ones, so the pseudonym remains stable.
    """

    name = "phone"
    patterns = [rf"\+[2-9](?:[ -]?\d){{{digits - 1}}}" for digits in range(15, 7, -1)]
    inner_blank = r"(?<=\+[\d ().-]{1,28}|\)) (?=[\d(])"

    def digits(self, value: Column) -> Column:
        return _to_digit_array(
            substr(_extract_digits(value), F.length(self._country(value)) + 1)
        )

    def block(self, value: Column) -> Column:
        return when(F.length(self._country(value)) == 3, 5).otherwise(10)

    def render(self, value: Column, digits: Column) -> Column:
        return _apply_layout(
            value, concat(self._country(value), _join_as_string(digits))
        )

    @staticmethod
    def _country(value: Column) -> Column:
        """Return the country prefix: empty, "1", or three digits, which cover any other code."""
        return regexp_extract(regexp_replace(value, "[ -]", ""), r"^\+(1|\d{3})", 1)


class NorthAmericanPhone(Phone):
    """A ten-digit phone number in 3-3-4 groups, with an optional +1 prefix."""

    patterns = [
        r"\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}"
        r"|(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"
    ]


class Ipv4(Format):
    """Four octets up to 255, without leading zeros. Each octet keeps its number of digits."""

    name = "ipv4"
    patterns = [r"\d{1,3}(?:\.\d{1,3}){3}"]

    def is_valid(self, value: Column) -> Column:
        in_range = array_max(self._parts(value).cast("array<int>")) <= 255
        return in_range & ~value.rlike(r"\b0\d")

    def digits(self, value: Column) -> Column:
        return transform(
            self._parts(value), lambda octet: octet.cast("int") - self._least(octet)
        )

    def radices(self, value: Column) -> Column:
        return transform(
            self._parts(value), lambda octet: _lookup_by_length(octet, [10, 90, 156])
        )

    def render(self, value: Column, digits: Column) -> Column:
        octets = zip_with(
            self._parts(value), digits, lambda octet, new: self._least(octet) + new
        )
        return _join_as_string(octets, ".")

    @staticmethod
    def _parts(value: Column) -> Column:
        return split(value, r"\.")

    @staticmethod
    def _least(octet: Column) -> Column:
        return _lookup_by_length(octet, [0, 10, 100])


class Date(Format):
    """A valid date from 1900 to 2099, as ``yyyy-M-d``, ``d.M.yyyy`` or ``M/d/yyyy``.

    A month or day below 10 stays below 10, so the same pseudonym fits with or without zero padding.
    A leap day maps only to the leap day of another year.
    """

    name = "date"
    patterns = [r"\d{4}-\d\d?-\d\d?|\d\d?\.\d\d?\.\d{4}|\d\d?/\d\d?/\d{4}"]

    _FIRST_YEAR, _FIRST_LEAP_YEAR, _LEAP_DAY = 1900, 1904, 229

    def is_valid(self, value: Column) -> Column:
        return F.year(self._day(value)).between(
            self._FIRST_YEAR, self._FIRST_YEAR + 199
        )

    def digits(self, value: Column) -> Column:
        year = F.year(self._day(value))
        leap_idx = floor((year - self._FIRST_LEAP_YEAR) / 4)
        year_idx = year - self._FIRST_YEAR
        day_idx = array_position(self._days_like(value), self._month_and_day(value)) - 1
        leap = array(leap_idx / 7, leap_idx % 7)
        regular = array(year_idx, day_idx)
        return (
            when(self._is_leap_day(value), leap).otherwise(regular).cast("array<int>")
        )

    def radices(self, value: Column) -> Column:
        regular = array(lit(200), size(self._days_like(value)))
        return when(self._is_leap_day(value), lit([7, 7])).otherwise(regular)

    def render(self, value: Column, digits: Column) -> Column:
        leap = (
            self._FIRST_LEAP_YEAR + 4 * (7 * digits[0] + digits[1])
        ) * 10_000 + self._LEAP_DAY
        regular = (self._FIRST_YEAR + digits[0]) * 10_000 + self._days_like(value)[
            digits[1]
        ]
        ymd = when(self._is_leap_day(value), leap).otherwise(regular).cast("string")
        order = when(value.contains("."), "$3 $2 $1").when(
            value.contains("/"), "$2 $3 $1"
        )
        padded = split(
            regexp_replace(ymd, "(....)(..)(..)", order.otherwise("$1 $2 $3")), " "
        )
        parts = zip_with(
            padded, split(value, r"\D"), lambda new, old: right(new, F.length(old))
        )
        return _apply_layout(value, _join_as_string(parts))

    def _days_like(self, value: Column) -> Column:
        """Return the non-leap days, as 100 * month + day, with the same month and day widths."""
        days_by_width = [[], [], [], []]
        for day in (date(2001, 1, 1) + timedelta(offset) for offset in range(365)):
            days_by_width[2 * (day.month > 9) + (day.day > 9)].append(
                100 * day.month + day.day
            )
        month_day = self._month_and_day(value)
        group_idx = 2 * (month_day > 999).cast("int") + (month_day % 100 > 9).cast(
            "int"
        )
        return from_json(lit(str(days_by_width)), "array<array<int>>")[group_idx]

    def _is_leap_day(self, value: Column) -> Column:
        return self._month_and_day(value) == self._LEAP_DAY

    def _month_and_day(self, value: Column) -> Column:
        return let(self._day(value), lambda day: 100 * month(day) + dayofmonth(day))

    @staticmethod
    def _day(value: Column) -> Column:
        iso = regexp_replace(value, r"(\d+)\.(\d+)\.(\d+)", "$3-$2-$1")
        return regexp_replace(iso, r"(\d+)/(\d+)/(\d+)", "$3-$1-$2").try_cast("date")


class Email(Format):
    """An email address. Digits and Latin, Greek or Cyrillic letters before the @ are permuted."""

    name = "email"

    _LETTER = r"A-Za-z\dÀ-ÖØ-öø-ɏΆΈ-ΊΌΎ-ΡΣ-ώЀ-ҁҊ-ӿḀ-ỿ̀-ͯ"
    _SYMBOL = "[" + "".join(f"{first}-{last}" for first, last in _ALPHABETS) + "]"
    patterns = [
        rf"[{_LETTER}][{_LETTER}._%+-]{{0,63}}+@(?:[{_LETTER}-]{{1,63}}\.){{1,8}}[A-Za-z]{{2,24}}"
    ]

    def digits(self, value: Column) -> Column:
        return transform(
            self._symbols(value), lambda code: code - self._alphabet(code)[0]
        )

    def radices(self, value: Column) -> Column:
        return transform(self._symbols(value), lambda code: self._alphabet(code)[1])

    def tweak(self, value: Column) -> Column:
        return lower(substring_index(value, "@", -1))

    def render(self, value: Column, digits: Column) -> Column:
        def to_hex_code_point(old_code: Column, digit: Column) -> Column:
            return lpad(F.hex(self._alphabet(old_code)[0] + digit), 4, "0")

        hex_codes = _join_as_string(
            zip_with(self._symbols(value), digits, to_hex_code_point)
        )
        symbols = decode(unhex(hex_codes), "UTF-16BE")
        local_part = _apply_layout(
            substring_index(value, "@", 1), symbols, self._SYMBOL
        )
        return concat_ws("@", local_part, substring_index(value, "@", -1))

    def _symbols(self, value: Column) -> Column:
        matches = regexp_extract_all(
            substring_index(value, "@", 1), lit(self._SYMBOL), 0
        )
        return transform(matches, lambda symbol: F.ascii(symbol))

    @staticmethod
    def _alphabet(code: Column) -> Column:
        """Return the first code point and the size of the alphabet that contains ``code``."""
        alphabets = [
            [ord(first), ord(last) - ord(first) + 1] for first, last in _ALPHABETS
        ]
        alphabets_col = from_json(lit(str(alphabets)), "array<array<int>>")
        return element_at(
            F.filter(alphabets_col, lambda alphabet: alphabet[0] <= code), -1
        )


# Ordered from least to most prone to false positives.
FORMATS = (
    Email(),
    Iban(),
    SocialSecurityNumber(),
    NorthAmericanPhone(),
    Ipv4(),
    Date(),
    Card(),
    Phone(),
)


def interleave(segments: Column, replacements: Column) -> Column:
    """Join n ``segments`` into one string, with the n - 1 ``replacements`` between them."""
    return array_join(
        zip_with(segments, replacements, lambda a, b: concat_ws("", a, b)), ""
    )


def _apply_layout(value: Column, symbols: Column, pattern: str = r"\d") -> Column:
    return interleave(split(value, pattern), split(symbols, ""))


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, r"\D", "")


def _digit_count(value: Column) -> Column:
    return F.length(_extract_digits(value))


def _to_digit_array(digit_string: Column) -> Column:
    return split(digit_string, "").cast("array<int>")


def _join_as_string(values: Column, separator: str = "") -> Column:
    return array_join(values.cast("array<string>"), separator)


def _lookup_by_length(text: Column, choices: list[int]) -> Column:
    return element_at(lit(choices), F.length(text))
