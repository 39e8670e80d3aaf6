"""PII format definitions: how each type of value is matched, validated, encoded and rendered.

All expressions are Spark SQL over ``v``, the matched text, and ``xs``, its permuted symbols.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from typing import NamedTuple

from stepwell.functions.sqltext import bind_variable, literal, literal_list


class PiiFormat(NamedTuple):
    """A text format for one ``kind`` of PII. Formats of the same kind share pseudonyms.

    ``symbols`` is an array of structs, each holding an integer ``x`` and its exclusive upper bound
    ``radix``. ``render`` must produce a valid value for any integers within those bounds.
    """

    kind: str
    pattern: str
    valid: str
    symbols: str
    render: str


def extract_matches(text: str, pattern: str) -> str:
    """Return SQL for the array of all matches of ``pattern`` in ``text``."""
    return f"regexp_extract_all({text}, {literal(pattern)}, 0)"


def replace_matches(text: str, pattern: str, replacements: str) -> str:
    """Return SQL that replaces the nth match with the nth element of ``replacements``."""
    unmatched_parts = f"split({text}, {literal(pattern)})"
    return f"concat_ws('', zip_with({unmatched_parts}, {replacements}, (gap, new) -> concat_ws('', gap, new)))"


def _symbol_struct(x: str, radix: int | str) -> str:
    return f"named_struct('x', int({x}), 'radix', int({radix}))"


def _extract_group(pattern: str) -> str:
    return f"regexp_extract(v, {literal(pattern)}, 1)"


def _extract_digits(text: str) -> str:
    return f"regexp_replace({text}, '[^0-9]', '')"


def _apply_original_layout(digits: str) -> str:
    return replace_matches("v", "[0-9]", extract_matches(digits, "[0-9]"))


def _digits_to_symbols(digits: str) -> str:
    return f"transform({extract_matches(digits, '[0-9]')}, digit -> {_symbol_struct('digit', 10)})"


def _make_alphabet_format(
    kind: str, prefix: str, body: str, suffix: str, alphabets: Sequence[str]
) -> PiiFormat:
    """Build a format that replaces each character of ``body`` with one from the same alphabet.

    A letter or digit outside all alphabets is mapped into the last one and cannot be restored.
    """
    char_pattern = rf"[\p{{L}}\p{{N}}{re.escape(''.join(alphabets))}]"
    when_clauses = " ".join(
        f"WHEN contains('{letters}', c) THEN '{letters}'" for letters in alphabets
    )
    alphabet = f"CASE {when_clauses} ELSE '{alphabets[-1]}' END"
    char_index = (
        "if(contains(letters, c), instr(letters, c) - 1, ascii(c) % length(letters))"
    )
    symbol = bind_variable(
        "letters", alphabet, _symbol_struct(char_index, "length(letters)")
    )
    prefix_sql = _extract_group(f"^({prefix})")
    body_sql = _extract_group(f"^{prefix}({body})")
    suffix_sql = _extract_group(f"({suffix})$")
    replacements = f"zip_with({extract_matches(body_sql, char_pattern)}, xs, (c, x) -> substr({alphabet}, x + 1, 1))"
    return PiiFormat(
        kind,
        prefix + body + suffix,
        "true",
        f"transform({extract_matches(body_sql, char_pattern)}, c -> {symbol})",
        f"concat({prefix_sql}, {replace_matches(body_sql, char_pattern, replacements)}, {suffix_sql})",
    )


def _luhn_sum_sql(digits: str) -> str:
    term_lambda = (
        "(d, place) -> if(place % 2 = 0, int(d), int(d) * 2 % 10 + int(d) DIV 5)"
    )
    reversed_digits = extract_matches(f"reverse({digits})", "[0-9]")
    return f"aggregate(transform({reversed_digits}, {term_lambda}), 0L, (total, term) -> total + term)"


def _make_card_format() -> PiiFormat:
    """Build the card format, which keeps the two network digits and recomputes the Luhn digit."""
    digits = _extract_digits("v")
    check_digit = f"""pmod(-{_luhn_sum_sql("concat(front, '0')")}, 10)"""
    payload = f"concat(left({digits}, 2), array_join(xs, ''))"
    return PiiFormat(
        "card",
        r"(?<!\d\.)(?:2[2-7]|[3-6]\d)\d\d(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        f"{_luhn_sum_sql(digits)} % 10 = 0",
        _digits_to_symbols(f"substr({digits}, 3, length({digits}) - 3)"),
        _apply_original_layout(
            bind_variable("front", payload, f"concat(front, {check_digit})")
        ),
    )


def _mod_97_sql(iban: str) -> str:
    characters = extract_matches(
        f"concat(substr({iban}, 5), left({iban}, 4))", "[0-9A-Z]"
    )
    merge_lambda = "(rest, c) -> if(c < 'A', rest * 10 + ascii(c) - 48, rest * 100 + ascii(c) - 55) % 97"
    return f"aggregate({characters}, 0, {merge_lambda})"


def _make_iban_format() -> PiiFormat:
    """Build the IBAN format, which keeps the country and letters and recomputes the check digits."""
    with_zero_checksum = _apply_original_layout("concat('00', array_join(xs, ''))")
    with_checksum = (
        f"overlay(draft, lpad(string(98 - {_mod_97_sql('draft')}), 2, '0'), 3)"
    )
    return PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)",
        f"{_mod_97_sql('v')} = 1",
        _digits_to_symbols("substr(v, 5)"),
        bind_variable("draft", with_zero_checksum, with_checksum),
    )


def _make_ssn_format() -> PiiFormat:
    """Build the SSN format: area 001-899 except 666, group 01-99 and serial number 0001-9999."""
    area = "int(left(v, 3))"
    group = "int(substr(v, 5, 2))"
    serial = "int(right(v, 4))"
    radix_by_field = {
        f"{area} - if({area} > 666, 2, 1)": 898,
        f"{group} - 1": 99,
        f"{serial} - 1": 9999,
    }
    return PiiFormat(
        "ssn",
        r"\d{3}-\d\d-\d{4}",
        f"{area} BETWEEN 1 AND 899 AND {area} <> 666 AND {group} > 0 AND {serial} > 0",
        f"array({', '.join(_symbol_struct(*field) for field in radix_by_field.items())})",
        "format_string('%03d-%02d-%04d', xs[0] + if(xs[0] < 665, 1, 2), xs[1] + 1, xs[2] + 1)",
    )


def _make_phone_format(pattern: str, kept: str) -> PiiFormat:
    """Build a phone format that preserves the first ``kept`` digits (the country code)."""
    digits = _extract_digits("v")
    return PiiFormat(
        "phone",
        pattern,
        f"length({digits}) BETWEEN 9 AND 15",
        _digits_to_symbols(f"substr({digits}, {kept} + 1)"),
        _apply_original_layout(f"concat(left({digits}, {kept}), array_join(xs, ''))"),
    )


def _make_ip_address_format() -> PiiFormat:
    """Build the IPv4 format, which preserves the number of digits in each octet."""
    octets = extract_matches("v", "[0-9]+")
    lower_bound = "if(int(n) < 10, 0, if(int(n) < 100, 10, 100))"
    radix = "if(int(n) < 10, 10, if(int(n) < 100, 90, 156))"
    replacements = f"zip_with({octets}, xs, (n, x) -> lpad(string({lower_bound} + x), length(n), '0'))"
    return PiiFormat(
        "ip",
        r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)",
        f"forall({octets}, n -> int(n) < 256)",
        f"transform({octets}, n -> {_symbol_struct(f'int(n) - {lower_bound}', radix)})",
        replace_matches("v", "[0-9]+", replacements),
    )


# The English month names.
_MONTHS = "January February March April May June July August September October November December".split()
_MIN_DATE = "DATE '1900-01-01'"
_ERAS, _ERA_DAYS = 17, 4297
"""The factors of 73,049, the number of days from 1900 through 2099."""


def _make_date_format(pattern: str, *field_order: str) -> PiiFormat:
    """Build a format for valid dates from 1900 through 2099, with fields in ``field_order``."""
    field_pattern = "[0-9]+|[A-Za-z]+"
    months = f"array({literal_list(_MONTHS)})"
    parsed_fields = {
        name: f"{extract_matches('v', field_pattern)}[{index}]"
        for index, name in enumerate(field_order)
    }
    month = (
        parsed_fields.get("month")
        or f"array_position({months}, {parsed_fields['month name']})"
    )
    day = parsed_fields.get("day") or parsed_fields["bare day"]
    date = f"try_cast(concat_ws('-', {parsed_fields['year']}, {month}, {day}) AS DATE)"
    day_offset = f"datediff({date}, {_MIN_DATE})"
    rendered_fields = {
        "year": "string(year(moved))",
        "month": "format_string('%02d', month(moved))",
        "month name": f"element_at({months}, month(moved))",
        "day": "format_string('%02d', day(moved))",
        "bare day": "string(day(moved))",
    }
    permuted_date = f"date_add({_MIN_DATE}, xs[0] * {_ERA_DAYS} + xs[1])"
    replacements = bind_variable(
        "moved",
        permuted_date,
        f"array({', '.join(rendered_fields[name] for name in field_order)})",
    )
    symbols = (
        _symbol_struct(f"n DIV {_ERA_DAYS}", _ERAS),
        _symbol_struct(f"n % {_ERA_DAYS}", _ERA_DAYS),
    )
    return PiiFormat(
        "date",
        pattern,
        f"{day_offset} BETWEEN 0 AND {_ERAS * _ERA_DAYS - 1}",
        bind_variable("n", day_offset, f"array({', '.join(symbols)})"),
        replace_matches("v", field_pattern, replacements),
    )


_MONTH_NAME_PATTERN = f"(?:{'|'.join(_MONTHS)})"
_ALPHANUMERIC = (string.digits, string.ascii_uppercase, string.ascii_lowercase)
_HEX_PRESERVING_ALPHABETS = (
    string.digits,
    *(letters[:6] for letters in _ALPHANUMERIC[1:]),
    *(letters[6:] for letters in _ALPHANUMERIC[1:]),
)
_SECRET_LABEL_PATTERN = (
    r"""(?i:password|passwd|secret|token|(?:api|access|secret)[_-]?key)["']?[ \t]{0,3}"""
    r"""(?:=[ \t]{0,3}["']?|:[ \t]{0,3}(?:["']|(?=\S{0,64}\d)))"""
)

FORMATS = (
    _make_alphabet_format(
        "secret",
        _SECRET_LABEL_PATTERN,
        r"[!#-&(-~]{8,}+",
        "",
        _HEX_PRESERVING_ALPHABETS,
    ),
    _make_alphabet_format(
        "secret", "A[KS]IA", r"[A-Z\d]{16}", "", _HEX_PRESERVING_ALPHABETS
    ),
    _make_alphabet_format(
        "secret", "gh[oprsu]_", r"[A-Za-z\d]{36}", "", _HEX_PRESERVING_ALPHABETS
    ),
    _make_alphabet_format(
        "email",
        "",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,127}+",
        r"@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,63}",
        _ALPHANUMERIC,
    ),
    _make_iban_format(),
    _make_card_format(),
    _make_ssn_format(),
    _make_ip_address_format(),
    _make_phone_format(
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[ .-]\d{3}[.-])\d{4}",
        kept=f"length({_extract_digits('v')}) - 10",
    ),
    _make_phone_format(r"\+[17][ .-]?\d{3}[ .-]?\d{3}[ .-]?\d\d[ .-]?\d\d", kept="1"),
    _make_phone_format(r"\+[2-9](?:[ .-]?\(?\d\)?){7,13}[ .-]?\d", kept="2"),
    _make_date_format(r"\d{4}[-/]\d\d[-/]\d\d", "year", "month", "day"),
    _make_date_format(r"\d\d?/\d\d?/\d{4}", "month", "day", "year"),
    _make_date_format(r"\d\d?[./-]\d\d?[./-]\d{4}", "day", "month", "year"),
    _make_date_format(
        rf"{_MONTH_NAME_PATTERN} \d\d?, \d{{4}}", "month name", "bare day", "year"
    ),
    _make_date_format(
        rf"\d\d? {_MONTH_NAME_PATTERN} \d{{4}}", "bare day", "month name", "year"
    ),
)
"""Default formats in order of precedence. Ambiguous dates with slashes are parsed month first."""
