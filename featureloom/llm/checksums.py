"""Checksum and range validators that filter out false positive identifier matches."""

from __future__ import annotations

import ipaddress
import re

# Spanish DNI check letters, indexed by the number modulo 23.
DNI_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"


def extract_digits(value: str) -> str:
    """Remove all non-digit characters."""
    return re.sub("[^0-9]+", "", value)


def passes_luhn(digits: str) -> bool:
    """Return whether the digit sum is a multiple of ten after doubling every second digit from the right."""
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def is_card_number(value: str) -> bool:
    """Return whether the value has 13 to 19 digits and passes the Luhn check."""
    digits = extract_digits(value)
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def is_iban(value: str) -> bool:
    """Return whether the value has 15 to 34 characters, ignoring spaces, and passes the IBAN mod-97 check."""
    compact = value.replace(" ", "")
    rotated = compact[4:] + compact[:4]
    return (
        15 <= len(compact) <= 34
        and int("".join(str(int(character, 36)) for character in rotated)) % 97 == 1
    )


def is_french_nir(value: str) -> bool:
    """Validate the two trailing mod-97 check digits of a French social security number (NIR)."""
    number, check_digits = divmod(int(extract_digits(value)), 100)
    return check_digits == 97 - number % 97


def is_spanish_dni(value: str) -> bool:
    """Validate the check letter of a Spanish identity number (DNI)."""
    return value[-1] == DNI_LETTERS[int(extract_digits(value)) % 23]


def is_us_ssn(value: str) -> bool:
    """Return whether a US Social Security number is within the issued ranges."""
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def is_phone_number(value: str) -> bool:
    """Return whether the value has 9 to 15 digits."""
    return 9 <= len(extract_digits(value)) <= 15


def is_ipv4(value: str) -> bool:
    """Return whether every octet is at most 255, ignoring leading zeros."""
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def is_ipv6(value: str) -> bool:
    """Return whether the value is a valid IPv6 address in full or compressed form."""
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True
