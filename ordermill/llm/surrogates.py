"""Format-preserving surrogates for personal data (PII), derived from a secret key."""

import hmac
import ipaddress
import random
import string
import unicodedata
from collections.abc import Sequence

from ordermill.llm.personal_data import (
    FAMILY,
    FEMALE,
    GIVEN_NAMES,
    MALE,
    iban_remainder,
    luhn_remainder,
)

NAME_KINDS = (FEMALE, MALE, FAMILY)

# Lengthen the surrogate after this many collisions, so a format cannot run out of values.
_ATTEMPTS_PER_LENGTH = 4
# Consonants and vowels used to generate synthetic words in each script.
_LETTERS = {
    "LATIN": ("bcdfghklmnprstvz", "aeiou"),
    "CYRILLIC": ("бвгдзклмнпрстфхш", "аеиоу"),
    "GREEK": ("βγδζθκλμνπρστφχ", "αεηιο"),
}
# Gendered suffixes for synthetic given names.
_GIVEN_NAME_SUFFIXES = {
    "LATIN": {FEMALE: "na", MALE: "no"},
    "CYRILLIC": {FEMALE: "на", MALE: "н"},
    "GREEK": {FEMALE: "να", MALE: "νος"},
}
# Gendered surname suffixes, which are preserved in the surrogate.
_SURNAME_SUFFIXES = (
    "ev eva ov ova ska ski ев ева ин ина ов ова ская ский ας ης ος ου".split()
)


class _KeyedRandom:
    """HMAC-seeded random generator whose output is reproducible only with the key."""

    def __init__(self, key: bytes, *subject: object):
        self._random = random.Random(_digest(key, *subject))

    def one(self, options: Sequence):
        return options[int(self._random.random() * len(options))]

    def digits(self, count: int) -> str:
        return "".join(self.one(string.digits) for _ in range(count))

    def like(self, text: str) -> str:
        """Randomize digits and letters, preserving script, case and all other characters."""
        return "".join(map(self._like_character, text))

    def _like_character(self, character: str) -> str:
        if character in string.digits:
            return self.one(string.digits)
        if not character.isalnum():
            return character
        if letters := _LETTERS.get(_get_script(character)):
            letter = self.one(letters[character.lower() in letters[1]])
            return letter.upper() if character.isupper() else letter
        # Unicode groups letters by script, so sample from nearby code points.
        block = map(chr, range(ord(character) & ~63, (ord(character) | 63) + 1))
        return self.one(
            [
                candidate
                for candidate in block
                if _get_character_class(candidate) == _get_character_class(character)
            ]
        )


def propose(key: bytes, kind: str, value: str, attempt: int) -> str:
    """Generate a surrogate of the same kind as ``value``. Each attempt draws a new candidate."""
    rng = _KeyedRandom(key, kind, value, attempt)
    extra_length = attempt // _ATTEMPTS_PER_LENGTH
    if kind in NAME_KINDS:
        return _name(key, rng, kind, value, attempt)
    if kind == "email":
        user, _, domain = value.rpartition("@")
        host, _, tld = domain.rpartition(".")
        host = _KeyedRandom(key, "host", domain).like(host)
        return f"{rng.like(user)}{rng.digits(extra_length)}@{host}.{tld}"
    if kind == "ipv4":
        octets = [rng.one(range(1, 224)), *(rng.one(range(256)) for _ in range(3))]
        return ".".join(map(str, octets))
    if kind == "ipv6":
        groups = [
            rng.one(range(0x2000, 0x4000)),
            *(rng.one(range(1 << 16)) for _ in range(7)),
        ]
        return ipaddress.IPv6Address(
            ":".join(f"{group:x}" for group in groups)
        ).compressed
    if kind == "card":
        payload = value[0] + rng.digits(len(value) - 2 + extra_length)
        return (
            f"{payload}{(luhn_remainder(value) - luhn_remainder(payload + '0')) % 10}"
        )
    if kind == "iban":
        account = rng.like(value[4:]) + rng.digits(extra_length)
        return (
            f"{value[:2]}{98 - iban_remainder(f'{value[:2]}00{account}'):02}{account}"
        )
    for alphabet in (string.digits, "0123456789abcdef", "0123456789ABCDEF"):
        if set(value) <= set(alphabet):
            return "".join(rng.one(alphabet) for _ in range(len(value) + extra_length))
    return rng.like(value) + rng.digits(extra_length)


def format_surrogate(kind: str, surrogate: str, original: str) -> str:
    """Format a surrogate to match the case and separators of the original value."""
    if kind in NAME_KINDS:
        return surrogate.title()
    if kind in ("email", "ipv6"):
        return surrogate.upper() if original.isupper() else surrogate
    if kind in ("ipv4", "secret"):
        return surrogate
    surrogate_chars = iter(surrogate)
    formatted = [next(surrogate_chars) if char.isalnum() else char for char in original]
    return "".join([*formatted, *surrogate_chars])


def _digest(key: bytes, *subject: object) -> bytes:
    return hmac.digest(key, "\0".join(map(str, subject)).encode(), "sha256")


def _get_script(character: str) -> str:
    return unicodedata.name(character, "").partition(" ")[0]


def _get_character_class(character: str) -> tuple[str, str]:
    return _get_script(character), unicodedata.category(character)


def _name(key: bytes, rng: _KeyedRandom, kind: str, name: str, attempt: int) -> str:
    script = _get_script(name[0])
    extra_length = attempt // _ATTEMPTS_PER_LENGTH
    known_names = GIVEN_NAMES.get((script, kind), [])
    if name in known_names and attempt == 0:
        # A keyed cyclic permutation ensures no known name maps to itself or collides with another.
        shuffled_names = sorted(
            known_names, key=lambda known_name: _digest(key, "circle", known_name)
        )
        return shuffled_names[shuffled_names.index(name) - 1]
    if script not in _LETTERS:
        return rng.like(name + name[-1] * extra_length)

    def generate_name_part(part: str) -> str:
        if kind == FAMILY:
            suffix = max(filter(part.endswith, _SURNAME_SUFFIXES), key=len, default="")
            suffix = rng.one(_LETTERS[script][0]) + suffix
        else:
            suffix = _GIVEN_NAME_SUFFIXES[script][kind]
        num_syllables = max((len(part) - len(suffix)) // 2, 2) + extra_length
        return (
            "".join(rng.one(letters) for letters in _LETTERS[script] * num_syllables)
            + suffix
        )

    return "-".join(map(generate_name_part, name.split("-")))
