"""Brute-force reference PII detector that validates every candidate substring of a text."""

import ipaddress
import re
import unicodedata
from datetime import datetime

IBAN_LENGTHS = {"BE": 16, "DE": 22, "ES": 24, "GB": 22}
MAX_VALUE_LENGTH = 90


def luhn_checksum(number):
    digits = [int(digit) for digit in reversed(re.sub(r"\D", "", number))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10


def iban_remainder(iban):
    compact = iban.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def shape(text):
    return [unicodedata.category(char) if char.isalnum() else char for char in text]


def try_parse(parse, *args):
    try:
        return parse(*args)
    except ValueError:
        return None


def classify_pii(value, trailing_text):
    """Return ``(precedence, kind)`` if ``value`` is valid PII given its trailing text, else None."""
    if re.fullmatch(r"[^\W_][\w.%+-]{0,63}@([\w-]+\.){1,8}[A-Za-z]{2,24}", value):
        return 0, "email"
    if re.fullmatch(r"[A-Z]{2}\d\d( ?[A-Z\d])+", value):
        has_valid_length = len(value.replace(" ", "")) == IBAN_LENGTHS.get(value[:2])
        return (1, "iban") if has_valid_length and iban_remainder(value) == 1 else None
    if re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", value):
        return 2, "ssn"
    if re.fullmatch(r"\+1[ .-]?(\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}", value):
        return 3, "phone"
    if re.fullmatch(r"(\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}", value):
        return 3, "phone"
    if re.fullmatch(r"[\d./-]{7,15}", value):
        if try_parse(ipaddress.IPv4Address, value):
            return 4, "ipv4"
        date_formats = "%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y"
        dates = (try_parse(datetime.strptime, value, fmt) for fmt in date_formats)
        if any(date and 1900 <= date.year <= 2099 for date in dates):
            return 5, "date"
    if re.fullmatch(r"\d{13,19}|\d{4}[ -]\d{6}[ -]\d{4,5}|\d{4}(-\d{4}){3}", value):
        return None if luhn_checksum(value) else (6, "card")
    if re.fullmatch(r"\d{4}([ -]\d{4}){3}", value):
        is_year_or_amount = value < "22" and re.match(r"[ -]\d{4}", trailing_text)
        return None if luhn_checksum(value) or is_year_or_amount else (7, "card")
    if re.fullmatch(r"\+[2-9]([ -]?\d){7,14}", value):
        return 8, "phone"
    return None


def find(text):
    """Return the non-overlapping ``(start, end, kind)`` spans to pseudonymise."""
    starts = [
        match.start() for match in re.finditer(r"(?<![0-9A-Za-z])(?<!\d\.)", text)
    ]
    ends = {
        match.start() for match in re.finditer(r"(?=T\d\d:)|(?![0-9A-Za-z]|\.\d)", text)
    }
    candidates = [
        (classification[0], start, -end, classification[1])
        for start in starts
        if re.search("[0-9@]", text[start : start + MAX_VALUE_LENGTH])
        for end in ends.intersection(range(start + 1, start + MAX_VALUE_LENGTH))
        if (classification := classify_pii(text[start:end], text[end : end + 5]))
    ]
    spans = []
    for _, start, neg_end, kind in sorted(candidates):
        if all(
            other_end <= start or -neg_end <= other_start
            for other_start, other_end, _ in spans
        ):
            spans.append((start, -neg_end, kind))
    return sorted(spans)


def extract_pseudonyms(original, rewritten):
    """Assert that only the PII values changed, then return the pseudonyms in ``rewritten``."""
    spans, patched = find(original), original
    for start, end, _ in spans:
        patched = patched[:start] + rewritten[start:end] + patched[end:]
    assert (
        patched == rewritten
        and shape(rewritten) == shape(original)
        and find(rewritten) == spans
    )
    assert all(original[start:end] != rewritten[start:end] for start, end, _ in spans)
    return [{"kind": kind, "value": rewritten[start:end]} for start, end, kind in spans]
