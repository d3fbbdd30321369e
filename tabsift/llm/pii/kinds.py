"""Supported PII kinds, with their candidate extraction patterns and labeling rules."""

import ipaddress
import math
import re
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from tabsift.llm.pii import gazetteers


@dataclass(frozen=True)
class Kind:
    """Detection rules for a PII kind. Candidates run from the start of a ``finder`` match to the end of group 1.

    If that capture group is unmatched, the match only consumes characters that cannot start a candidate,
    which keeps the search linear. Texts that do not match ``trigger`` are skipped.

    ``layout`` defines the regex labeler and ``check`` the checksum labeler. If ``must_pass`` is set, matches
    that fail the check are discarded. ``known`` and ``harmless`` are the positive and negative gazetteer
    patterns. ``cues`` and ``counter_cues`` are the positive and negative context words preceding the value.
    """

    name: str
    finder: str
    trigger: str = "[0-9]"
    layout: str | None = None
    check: Callable[[str], bool] | None = None
    must_pass: bool = False
    known: str | None = None
    harmless: str | None = None
    cues: str = ""
    counter_cues: str = ""


def _any_of(words: Iterable[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, words))})"


def _digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True


def _is_card(value: str) -> bool:
    digits = _digits(value)
    luhn_terms = (
        sum(divmod(int(digit) * (1 + index % 2), 10))
        for index, digit in enumerate(reversed(digits))
    )
    return 13 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _is_phone(value: str) -> bool:
    return 9 <= len(_digits(value)) <= 15


def _is_local_phone(value: str) -> bool:
    return (
        re.fullmatch("[2-9][0-9]{2}[2-9][0-9]{6}|0[1-9][0-9]{7,10}", _digits(value))
        is not None
    )


def _is_national_id(value: str) -> bool:
    area, group, serial = map(int, re.split("[ -]", value))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def _looks_random(value: str) -> bool:
    entropy = -sum(
        n / len(value) * math.log2(n / len(value)) for n in Counter(value).values()
    )
    return entropy >= 3 and len(re.findall("[-_/]", value)) <= 2 + len(value) // 20


_CARD_CUES = "amex card carte credit karte mastercard tarjeta visa"
_PHONE_CUES = "call cell fax mobile phone tel telefon telephone teléfono téléphone"
_NUMBER_NEGATIVE_CUES = "article doi invoice isbn item order part serial sku tracking"
_NAME_CUES = "author contact dear dr frau herr madame monsieur mr mrs ms name prof señor señora signed sincerely"
_GLOBAL_IPV6 = "[23][0-9a-f]{3}:"
_CAPITALISED = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]++"

# Candidates of these kinds are always treated as PII.
CERTAIN_KINDS = (
    Kind(
        "email",
        r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)?",
        trigger="@",
        layout=r"^[A-Za-z][^@]{0,63}@.*\.[A-Za-z]{2,12}$",
        known=rf"\.{_any_of(gazetteers.TOP_LEVEL_DOMAINS)}$",
        harmless=f"^{_any_of(gazetteers.ROLE_MAILBOXES)}@",
        cues="contact courriel correo email mail mailto write",
        counter_cues="clone install scp ssh",
    ),
    Kind(
        "ip",
        r"[0-9]++((?:\.[0-9]++){3})?",
        layout=r"^[1-9][0-9]{1,2}(\.(0|[1-9][0-9]{0,2})){3}$",
        check=_is_ip,
        must_pass=True,
        harmless=f"^{_any_of(gazetteers.PRIVATE_NETWORKS)}",
        cues="address client host ip login server",
        counter_cues="build chapter release section version",
    ),
    Kind(
        "card",
        r"([0-9](?:[ -]?[0-9])+)",
        layout=r"^([0-9]{4}[ -]?){3}[0-9]{3,4}$",
        check=_is_card,
        must_pass=True,
        known=f"^{_any_of(gazetteers.CARD_PREFIXES)}",
        cues=_CARD_CUES,
        counter_cues=_NUMBER_NEGATIVE_CUES,
    ),
    Kind(
        "phone",
        r"(\+[0-9][ ().0-9-]+[0-9])",
        layout=r"^\+[0-9]{1,3}[ .-]?(\([0-9]{1,4}\)[ .-]?)?[0-9]{1,12}+([ .-][0-9]{2,8}){0,4}$",
        check=_is_phone,
        must_pass=True,
        known=rf"^\+{_any_of(gazetteers.CALLING_CODES)}",
        cues=_PHONE_CUES,
        counter_cues=_NUMBER_NEGATIVE_CUES,
    ),
)

# These kinds are accepted based on their classifier score. If two accepted spans overlap, both are reported.
AMBIGUOUS_KINDS = (
    # Card numbers next to other digits (e.g. an expiry date), which the "card" kind matches as one invalid number.
    Kind(
        "payment_number",
        r"(?<![\w.-])([0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![\w-])",
        check=_is_card,
        must_pass=True,
        known=f"^{_any_of(gazetteers.CARD_PREFIXES)}",
        cues=_CARD_CUES,
        counter_cues=_NUMBER_NEGATIVE_CUES,
    ),
    Kind(
        "local_phone",
        r"(?<![\w.-])((?:\([0-9]{2,5}\) ?|[0-9]{3,5}[ ./-])[0-9]{3,4}[ .-]?[0-9]{3,4})(?![\w-]| [0-9]{3,4}\b)",
        layout=r"^(\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}$",
        check=_is_local_phone,
        cues=_PHONE_CUES,
        counter_cues=_NUMBER_NEGATIVE_CUES,
    ),
    Kind(
        "national_id",
        r"(?<![\w-])([0-9]{3}[ -][0-9]{2}[ -][0-9]{4})(?![\w-])",
        layout="-.*-",
        check=_is_national_id,
        cues="security ssn taxpayer",
        counter_cues=_NUMBER_NEGATIVE_CUES,
    ),
    Kind(
        "iban",
        r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?)\b",
        check=_is_iban,
        known=f"^{_any_of(gazetteers.IBAN_COUNTRIES)}",
        cues="account bank compte cuenta iban konto",
        counter_cues=_NUMBER_NEGATIVE_CUES,
    ),
    Kind(
        "account_number",
        r"(?<![\w.-])([0-9](?:[ -]?[0-9]){7,18})(?![\w-])",
        layout=r"^([0-9]{4}[ -]){3}[0-9]{4}$",
        cues="account card compte cuenta konto passport",
        counter_cues=_NUMBER_NEGATIVE_CUES,
    ),
    Kind(
        "secret",
        r"(?<![\w+/-])(?=[0-9_+/-]*+[A-Za-z])(?=[A-Za-z_+/-]*+[0-9])([A-Za-z0-9_+/-]{20,}+={0,2})",
        layout=r"^(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9_]{32,}={0,2}$",
        check=_looks_random,
        known=f"^{_any_of(gazetteers.KEY_PREFIXES)}",
        cues="apikey auth bearer credential key passwd password secret token",
        counter_cues="checksum commit digest hash http https md revision sha uuid www",
    ),
    Kind(
        "password",
        r"(?i)(?:(?<=password[:=])|(?<=password[:=] )|(?<=password = ))(\S{6,})",
        trigger="[Pp](assword|ASSWORD)",
        layout=r"^(?=.*\p{L}).*[0-9!#$%&@]",
        harmless=rf"^\P{{Alnum}}*+{_any_of(gazetteers.PASSWORD_PLACEHOLDERS)}?\P{{Alnum}}*+$",
        cues="password",
    ),
    Kind(
        "ipv6",
        r"(?<![\w:])([0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7})(?![\w:])",
        trigger=":[0-9A-Fa-f]{0,4}:",
        check=_is_ipv6,
        must_pass=True,
        known=f"^{_GLOBAL_IPV6}",
        harmless=f"^(?!{_GLOBAL_IPV6})",
        cues="address client host ip ipv login server",
    ),
    Kind(
        "address",
        rf"\b([0-9]{{1,5}} (?:{_CAPITALISED} ){{1,3}}{_CAPITALISED})",
        known=f" {_any_of(gazetteers.STREET_WORDS)}$",
        cues="address lives resides",
        counter_cues="chapter copyright figure page table version",
    ),
    Kind(
        "name",
        rf"{_CAPITALISED}(?=( (?:[A-Z]\. )?{_CAPITALISED}))",
        trigger=" ",
        known=f"^{_any_of(gazetteers.GIVEN_NAMES)} | {_any_of(gazetteers.FAMILY_NAMES)}$",
        harmless=rf"(^| ){_any_of(gazetteers.NON_PERSON_WORDS)}( |$)",
        cues=_NAME_CUES,
    ),
)

KINDS = CERTAIN_KINDS + AMBIGUOUS_KINDS
