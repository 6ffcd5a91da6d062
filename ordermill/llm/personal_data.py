"""Detect personally identifiable information (PII) in text."""

import ipaddress
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import regex

FEMALE = "female_name"
MALE = "male_name"
FAMILY = "family_name"

# Common given names by script and gender, used both for detection and as surrogates.
_GIVEN_NAME_LISTS = {
    ("LATIN", FEMALE): """
        alice amelia anna barbara camille carmen charlotte claudia elena elizabeth emily emma
        fatima hannah isabel jane jennifer jessica julia laura linda lucia maria marie mary monika
        nathalie olivia patricia priya sabine sarah sofia sophie susan ursula""",
    ("LATIN", MALE): """
        ahmed alejandro andreas antonio carlos charles daniel david diego george hans jacques james
        javier john joseph juan klaus luis manuel matthew michael miguel nicolas oliver pablo paul
        peter philippe pierre rahul richard robert stefan thomas william""",
    (
        "CYRILLIC",
        FEMALE,
    ): """
        анастасия анна дарья екатерина елена ирина марина мария наталья ольга светлана татьяна""",
    (
        "CYRILLIC",
        MALE,
    ): """
        александр алексей андрей борис владимир дмитрий иван игорь михаил николай павел сергей""",
    (
        "GREEK",
        FEMALE,
    ): "αγγελική βασιλική γεωργία δήμητρα ειρήνη ελένη κατερίνα μαρία σοφία",
    (
        "GREEK",
        MALE,
    ): "ανδρέας βασίλης γιάννης γιώργος δημήτρης κώστας νίκος πέτρος χρήστος",
}
GIVEN_NAMES = {category: names.split() for category, names in _GIVEN_NAME_LISTS.items()}
# Maps each title to the kind of the given name that follows it (FAMILY if gender-neutral).
_TITLES = {
    **dict.fromkeys(
        ["Frau", "Madame", "Mme", "Mrs", "Ms", "Señora", "Sra", "госпожа"], FEMALE
    ),
    **dict.fromkeys(["Herr", "Monsieur", "Mr", "Señor", "Sr", "господин"], MALE),
    **dict.fromkeys(["Dr", "Prof"], FAMILY),
}
_GENDER_BY_NAME = {
    name: gender for (_, gender), names in GIVEN_NAMES.items() for name in names
}


@dataclass(frozen=True)
class Mention:
    """A PII span in a text. All variants of an entity share the same ``kind`` and ``value``."""

    start: int
    end: int
    kind: str
    value: str


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum used by payment cards; 0 means the check digit is valid."""
    weighted = (
        int(digit) << (index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(value, 10)) for value in weighted) % 10


def iban_remainder(iban: str) -> int:
    """Return the IBAN mod-97 checksum; 1 means the check digits are valid."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _strip_separators(text: str) -> str:
    return "".join(filter(str.isalnum, text))


def _normalize_card_number(text: str) -> str | None:
    """Return the card number's digits, or None if it is invalid.

    16-digit numbers skip the Luhn check because a mistyped card number is still sensitive.
    """
    digits = _strip_separators(text)
    return digits if len(digits) == 16 or luhn_remainder(digits) == 0 else None


def _normalize_iban(text: str) -> str | None:
    iban = _strip_separators(text)
    return iban if iban_remainder(iban) == 1 else None


def _normalize_phone(text: str) -> str | None:
    digits = _strip_separators(text)
    return digits if 7 <= len(digits) <= 14 else None


def _normalize_ipv4(text: str) -> str | None:
    octets = [int(octet) for octet in text.split(".")]
    return ".".join(map(str, octets)) if max(octets) <= 255 else None


def _normalize_ipv6(text: str) -> str | None:
    try:
        return ipaddress.IPv6Address(text).compressed
    except ValueError:
        return None


def _validate_secret(text: str) -> str | None:
    return text if any(map(str.isdigit, text)) or len(text) >= 16 else None


# (kind, pattern, normalizer) entries; a normalizer returns None to reject a match. Earlier entries
# take precedence when matches overlap. Text outside the "it" capture group, such as a country code
# or API key prefix, is left unchanged.
_PII_FORMATS: list[tuple[str, str, Callable[[str], str | None]]] = [
    (
        "email",
        r"(?<![\w+-])(?P<it>\w[\w.%+-]{0,63}@(?:[\w-]{1,63}\.){1,8}\p{L}{2,24})",
        str.lower,
    ),
    (
        "secret",
        r"\b(?:AKIA|gh[opsu]_|sk-|[sr]k_live_|xox[bp]-)(?P<it>[A-Za-z0-9_-]{16,})",
        _validate_secret,
    ),
    (
        "secret",
        r"""(?i:api[_-]?key|password|secret|token)["']? ?[:=] ?["']?(?P<it>[A-Za-z0-9_+/-]{8,})""",
        _validate_secret,
    ),
    (
        "iban",
        r"\b(?P<it>[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
        _normalize_iban,
    ),
    (
        "ipv6",
        r"(?<![\w:])(?P<it>[0-9A-Fa-f]{4}(?:::?[0-9A-Fa-f]{1,4}){1,7})(?!\w)",
        _normalize_ipv6,
    ),
    (
        "ipv4",
        r"(?<!\w|[0-9]\.)(?P<it>[0-9]{1,3}(?:\.[0-9]{1,3}){3})(?!\w|\.[0-9])",
        _normalize_ipv4,
    ),
    (
        "national_id",
        r"(?<![\w-])(?P<it>[0-9]{3}-[0-9]{2}-[0-9]{4})(?![\w-])",
        _strip_separators,
    ),
    (
        "phone",
        r"(?<!\w)(?P<it>(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4})\b",
        _normalize_phone,
    ),
    (
        "card",
        r"(?<![\w+]|[0-9][.,])(?P<it>[0-9]{16}|[3-6][0-9]{12,18})(?!\w)",
        _normalize_card_number,
    ),
    (
        "card",
        r"(?<![\w+-])(?P<it>[0-9]{4}([ -])[0-9]{4}\2[0-9]{4}\2[0-9]{4})(?![\w-])",
        _normalize_card_number,
    ),
    (
        "card",
        r"(?<![\w+-])(?P<it>3[0-9]{3}([ -])[0-9]{6}\2[0-9]{5})(?![\w-])",
        _normalize_card_number,
    ),
    (
        "phone",
        r"(?<!\w)\+(?:[0-9]{1,3}[ .-]|[17]|[0-9]{2})"
        r"(?P<it>(?:\([0-9]{1,4}\) ?)?[0-9]{1,12}(?:[ .-][0-9]{2,8}){0,4})(?!\w)",
        _normalize_phone,
    ),
]
_DETECTORS = [
    (kind, regex.compile(pattern), normalize)
    for kind, pattern, normalize in _PII_FORMATS
]
# Every PII format fits on one line and contains one of these markers, so other lines are skipped.
_PREFILTER_RE = regex.compile(r"[0-9@:=_-]|AKIA")

_CAPITALISED_WORD_PATTERN = r"(?:[OD]['’])?\p{Lu}\p{Ll}{1,30}(?:-?\p{Lu}\p{Ll}{1,30})?"
_NAME_RE = regex.compile(rf"(?<![\w-]){_CAPITALISED_WORD_PATTERN}(?!\w)")
_FULL_NAME_RE = regex.compile(
    rf"(?<!\w)(?:(?P<title>\L<titles>)\.? (?:\L<titles>\.? )*(?:(?P<given>{_CAPITALISED_WORD_PATTERN}) )?"
    rf"|(?:(?P<given>\L<given>) ){{1,2}}(?:\p{{Lu}}\. )?)(?P<family>{_CAPITALISED_WORD_PATTERN})(?!\w)",
    titles=list(_TITLES),
    given=[name.capitalize() for name in _GENDER_BY_NAME],
)
_NAME_START_WORDS = {*_TITLES, *(name.capitalize() for name in _GENDER_BY_NAME)}
_WORD_BEFORE_CAPITAL_RE = regex.compile(r"\p{Lu}(?<=(\p{L}{2,12})\.? .)")


def find_mentions(text: str) -> list[Mention]:
    """Return the non-overlapping PII mentions in ``text``, sorted by start offset."""
    mentions, covered = [], bytearray(len(text))
    for mention in (*_find_structured_mentions(text), *_find_name_mentions(text)):
        if not any(covered[mention.start : mention.end]):
            covered[mention.start : mention.end] = b"\1" * (mention.end - mention.start)
            mentions.append(mention)
    return sorted(mentions, key=lambda mention: mention.start)


def _find_structured_mentions(text: str) -> Iterator[Mention]:
    line_end = 0
    while prefilter_match := _PREFILTER_RE.search(text, line_end):
        line_start = text.rfind("\n", 0, prefilter_match.start()) + 1
        line_end = text.find("\n", prefilter_match.start()) % (len(text) + 1)
        for kind, pattern, normalize in _DETECTORS:
            for match in pattern.finditer(text, line_start, line_end):
                if value := normalize(match["it"]):
                    yield Mention(*match.span("it"), kind, value)


def _find_name_mentions(text: str) -> Iterator[Mention]:
    """Find names starting with a title or known given name; yield every occurrence of each part."""
    if _NAME_START_WORDS.isdisjoint(_WORD_BEFORE_CAPITAL_RE.findall(text)):
        return
    kinds = {}
    for match in _FULL_NAME_RE.finditer(text):
        if match["family"] not in (*match.captures("given"), *_TITLES):
            for name in match.captures("given"):
                kinds.setdefault(
                    name, _GENDER_BY_NAME.get(name.lower()) or _TITLES[match["title"]]
                )
            kinds.setdefault(
                match["family"], _GENDER_BY_NAME.get(match["family"].lower(), FAMILY)
            )
    for match in _NAME_RE.finditer(text) if kinds else ():
        if kind := kinds.get(match[0]):
            yield Mention(*match.span(), kind, match[0].lower())
