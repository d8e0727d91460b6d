"""Candidate PII spans, and the regex, gazetteer and context labelers that vote on them.

A labeler votes +1 (PII), -1 (not PII) or 0 (abstain). Every pattern runs in linear time on any input.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import regex

LABELERS = ("format", "boundary", "gazetteer", "cue", "counter_cue")
# Cardinality of each shape feature: length, digit ratio, and the classes of the preceding and following characters.
SHAPE_CARDINALITIES = (6, 4, 4, 4)

_CONTEXT_CHARACTERS = 40


def _words(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Gazetteers: common given names and surnames in English, French, German and Spanish, mail providers, street types,
# IBAN countries, and prefixes of payment cards and service credentials.
GIVEN_NAMES = _words(
    """alice andreas anna antonio barbara carlos carmen catherine charles charlotte claire daniel david elizabeth
    emily emma francisco george hans helen isabel james jane javier jean jennifer jessica john josé joseph juan julia
    jürgen karen klaus laura linda lucía manuel margaret maria maría marie mary matthew michael michel mohammed monika
    nathalie nicolas oliver olivia patricia paul peter philippe pierre richard robert sabine sarah sophie stefan susan
    thomas ursula william wolfgang"""
)
SURNAMES = _words(
    """anderson becker bernard brown davies davis dubois durand evans fernández fischer garcia garcía gonzález
    hernández hoffmann hughes jackson johnson jones khan lefebvre leroy lópez martin martínez meyer miller moreau
    müller nguyen patel pérez roberts robinson rodríguez sánchez schmidt schneider schulz singh smith taylor thompson
    wagner wang weber williams wilson wright"""
)
MAIL_PROVIDERS = _words(
    "aol fastmail gmail gmx googlemail hotmail icloud outlook proton protonmail yahoo yandex"
)
STREET_TYPES = _words(
    "avenue boulevard close court crescent drive lane place road square street terrace way"
)
IBAN_COUNTRIES = _words(
    "AT BE CH CZ DE DK ES FI FR GB GR HU IE IT LU NL NO PL PT RO SE"
)
CARD_PREFIXES = (
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "34",
    "37",
    "35",
    "6011",
    "62",
    "65",
)
SECRET_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "ghp_",
    "gho_",
    "glpat-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)
# Values that look like PII but do not identify anyone.
PLACEHOLDERS = _words(
    "changeme dummy example false invalid localhost none null password redacted required test true"
)
PRIVATE_NETWORKS = (
    "0.",
    "10.",
    "127.",
    "169.254.",
    "192.168.",
    "255.",
    "fe80:",
    "2001:db8:",
)
# Context words indicating that the following number or capitalised phrase does not refer to a person.
COUNTER_CUES = _words(
    "article build chapter figure invoice isbn issn model order page ref section serial sku version"
)

_WORD = regex.compile(r"\p{L}+")
_NOT_DIGIT = regex.compile(r"[^0-9]+")
_TITLE = (
    r"(?:Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Mme|Monsieur|Madame|Sr|Sra|Señor|Señora)\.?"
)
_CAPITALISED = r"\p{Lu}\p{Ll}{1,30}+"
_SECRET_KEY = r"(?i:password|passwd|pwd|secret|token|api[_-]?key)"
_AT = r"(?: ?[(\[]at[)\]] ?)"
_DOT = r"(?: ?[(\[]dot[)\]] ?| dot )"


def _digits(text: str) -> str:
    return _NOT_DIGIT.sub("", text)


def _is_card(text: str) -> bool:
    """Return whether the text has 13 to 19 digits and passes the Luhn check."""
    digits = _digits(text)
    weighted_digits = (
        int(digit) << (position % 2) for position, digit in enumerate(reversed(digits))
    )
    return (
        13 <= len(digits) <= 19
        and sum(value // 10 + value % 10 for value in weighted_digits) % 10 == 0
    )


def _is_ip(text: str) -> bool:
    if ":" in text:
        return text.count("::") == 1 or (text.count(":") == 7 and "::" not in text)
    return all(
        (len(octet.lstrip("0")), octet.lstrip("0")) <= (3, "255")
        for octet in text.split(".")
    )


def _is_iban(text: str) -> bool:
    compact = text.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def _is_national_id(text: str) -> bool:
    return not regex.match(r"000|666|9|...-00|.{7}0000|BG|GB|KN|NK|NT|TN|ZZ", text)


def _looks_random(text: str) -> bool:
    return len(set(text)) >= 6 and (
        text.startswith(SECRET_PREFIXES) or bool(_digits(text))
    )


def _vote_on_name(text: str) -> int:
    words = text.lower().split()
    if words[-1] in SURNAMES or GIVEN_NAMES.intersection(words):
        return 1
    return -(len(words) > 1)


def _vote_on_email(text: str) -> int:
    domain_parts = _WORD.findall(text.lower())[-3:]
    return bool(MAIL_PROVIDERS.intersection(domain_parts)) - bool(
        PLACEHOLDERS.intersection(domain_parts)
    )


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    ``hint`` is a cheap RE2 prefilter that matches every text containing a candidate. ``base`` matches that are
    ``well_formed`` are always reported; other ``base`` matches and ``loose`` matches are left to the classifier. For
    kinds where non-PII is often well formed too, the format labeler votes +1 only if ``telling`` matches at the
    start of the candidate.
    """

    name: str
    hint: str
    base: regex.Pattern | None
    loose: regex.Pattern
    well_formed: Callable[[str], bool]
    gazetteer: Callable[[str], int]
    cues: frozenset[str]
    telling: regex.Pattern = regex.compile("")

    def candidates(self, text: str) -> Iterator[tuple[int, int, bool]]:
        """Yield ``(start, end, is_base)`` for each candidate span."""
        base_spans = (
            {match.span() for match in self.base.finditer(text)} if self.base else set()
        )
        for start, end in sorted(
            base_spans | {match.span() for match in self.loose.finditer(text)}
        ):
            yield start, end, (start, end) in base_spans and self.well_formed(
                text[start:end]
            )

    def votes(self, text: str, start: int, end: int) -> tuple[int, ...]:
        """Return each labeler's vote on a candidate, in ``LABELERS`` order."""
        span = text[start:end]
        left_context = _WORD.findall(
            text[max(start - _CONTEXT_CHARACTERS, 0) : start].lower()
        )
        return (
            (
                int(bool(self.telling.match(text, start)))
                if self.well_formed(span)
                else -1
            ),
            -(text[start - 1 : start].isalnum() or text[end : end + 1].isalnum()),
            self.gazetteer(span),
            int(not self.cues.isdisjoint(left_context[-4:])),
            -(not COUNTER_CUES.isdisjoint(left_context[-2:])),
        )


def extract_shape_features(text: str, start: int, end: int) -> tuple[int, ...]:
    """Return categorical features not used by any labeler, each less than its entry in ``SHAPE_CARDINALITIES``."""

    def classify_character(character: str) -> int:
        return (
            0
            if character in "\n"
            else 1 if character.isspace() else 2 if character.isalnum() else 3
        )

    length_bin = min(((end - start) // 4).bit_length(), 5)
    digit_ratio_bin = -(-3 * len(_digits(text[start:end])) // (end - start))
    return (
        length_bin,
        digit_ratio_bin,
        classify_character(text[start - 1 : start]),
        classify_character(text[end : end + 1]),
    )


# Lookbehinds in the base patterns only skip start positions already ruled out by an earlier failed match.
PII_KINDS = (
    PiiKind(
        "email",
        hint=r"@|[(\[]at[)\]]|dot[ )\]]",
        base=regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        loose=regex.compile(
            rf"(?<![\w.%+-])[\w.%+-]++(?:{_AT}[\w-]++(?:(?:\.|{_DOT})[\w-]++)++| at [\w-]++(?:{_DOT}[\w-]++)++)"
        ),
        well_formed=lambda text: "@" in text
        or bool(regex.search(r"\b(?:com|org|net|edu|gov|uk|de|fr|es)$", text)),
        gazetteer=_vote_on_email,
        cues=_words("contact correo courriel email kontakt mail mailto reach write"),
    ),
    PiiKind(
        "ip",
        hint=r"[0-9]\.[0-9]+\.[0-9]|:[0-9A-Fa-f]*:",
        base=regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        loose=regex.compile(
            r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){3,7}(?![\w:])"
        ),
        well_formed=_is_ip,
        gazetteer=lambda text: -text.lower().startswith(PRIVATE_NETWORKS),
        cues=_words("address adresse client dirección host ip login server"),
    ),
    PiiKind(
        "card",
        hint=r"[0-9]([ -]?[0-9]){12}",
        base=regex.compile(r"[0-9](?:[ -]?[0-9]){12,}+"),
        loose=regex.compile(
            r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}([ .-])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])"
        ),
        well_formed=_is_card,
        gazetteer=lambda text: (
            int(text.startswith(CARD_PREFIXES))
            if len(_digits(text)) in (15, 16)
            else -1
        ),
        cues=_words(
            "amex card carte credit debit karte kreditkarte mastercard tarjeta visa"
        ),
    ),
    PiiKind(
        "phone",
        hint=r"([0-9][ ().-]*){9}",
        base=regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        loose=regex.compile(
            r"(?<![0-9])(?:\+[0-9]{1,3} ?)?(?:(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}"
            r"|0[1-9](?:(?: [0-9]{2}){4}|[0-9]{1,3} [0-9]{3,4} ?[0-9]{3,4}))(?![0-9])"
        ),
        well_formed=lambda text: 9 <= len(_digits(text)) <= 15,
        gazetteer=lambda text: -_digits(text).startswith(("800", "0800", "1800")),
        cues=_words(
            "call fax handy mobile móvil phone ring tel telefon telephone teléfono tél téléphone"
        ),
    ),
    PiiKind(
        "iban",
        hint=r"[A-Z]{2}[0-9]{2}",
        base=None,
        loose=regex.compile(
            r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
        ),
        well_formed=_is_iban,
        gazetteer=lambda text: 1 if text[:2] in IBAN_COUNTRIES else -1,
        cues=_words("account bank compte cuenta iban konto transfer"),
    ),
    PiiKind(
        "national_id",
        hint=r"[0-9]{3}-[0-9]{2}-|[A-Z]{2}( ?[0-9]{2}){3}",
        base=None,
        loose=regex.compile(
            r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])|\b[A-Z]{2}(?: ?[0-9]{2}){3} ?[A-D]\b"
        ),
        well_formed=_is_national_id,
        gazetteer=lambda text: -(text.replace(" ", "") in ("123-45-6789", "QQ123456C")),
        cues=_words("insurance national nino security social ssn"),
    ),
    PiiKind(
        "secret",
        hint="|".join([_SECRET_KEY, *SECRET_PREFIXES]),
        base=None,
        loose=regex.compile(
            rf"""{_SECRET_KEY}["']? ?[=:] ?["']?\K[^\s"',;\[\]]{{6,}}+|\b(?:{"|".join(SECRET_PREFIXES)})[\w-]{{16,}}+"""
        ),
        well_formed=_looks_random,
        gazetteer=lambda text: text.startswith(SECRET_PREFIXES)
        - (text.lower() in PLACEHOLDERS),
        cues=_words("apikey bearer credentials key passwd password pwd secret token"),
    ),
    PiiKind(
        "address",
        hint=r"[0-9] \p{Lu}\p{Ll}+ \p{Lu}",
        base=None,
        loose=regex.compile(rf"(?<![\w.,-])[0-9]{{1,5}}(?: {_CAPITALISED}){{2,4}}\b"),
        well_formed=lambda text: text[0] != "0"
        and len(set(text.split())) == len(text.split()),
        gazetteer=lambda text: (
            1 if STREET_TYPES.intersection(text.lower().split()[2:]) else -1
        ),
        cues=_words("address deliver home lived lives living resides ship"),
        telling=regex.compile(rf"[0-9]+(?: {_CAPITALISED}){{2,4}}, \p{{Lu}}"),
    ),
    PiiKind(
        "name",
        hint=rf"\p{{Lu}}\p{{Ll}}+ \p{{Lu}}|{_TITLE} ",
        base=None,
        loose=regex.compile(
            rf"\b(?:{_TITLE} \K|{_CAPITALISED} (?!{_TITLE} )){_CAPITALISED}(?: {_CAPITALISED})*+\b"
        ),
        well_formed=lambda text: len(set(text.split())) == len(text.split()) <= 4,
        gazetteer=_vote_on_name,
        cues=_words(
            "dear dr frau herr madame miss mme monsieur mr mrs ms name named prof señor señora signed sr sra"
        ),
        telling=regex.compile(rf"(?<=\b{_TITLE} )"),
    ),
)
