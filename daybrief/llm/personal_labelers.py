"""Candidate generation and labeling functions for PII that cannot be identified by format alone.

There are three types of labeler: pattern labelers check a candidate's format, gazetteer labelers look up its words, and
context labelers check the surrounding words. None is reliable on its own; ``personal_data`` estimates their accuracies.
"""

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

from daybrief.llm.linear import Features
from daybrief.llm.personal_patterns import Span, extract_digits, has_digit, is_phone
from daybrief.llm.weak_labels import ABSTAIN, AGAINST, FOR

CONTEXT_WORDS = 4
_CONTEXT_CHARACTERS = 60
_WORD = re.compile(r"[^\W\d_]+")
_CAPITALIZED = r"[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]++"


def _word_set(words: str) -> frozenset[str]:
    return frozenset(words.split())


@dataclass(frozen=True)
class Gazetteers:
    """Lowercase lookup lists. The defaults are small samples of English, German, French and Spanish."""

    given_names: frozenset[str] = _word_set(
        """james john robert michael william david richard thomas mary patricia jennifer linda elizabeth susan sarah
        emma hans peter klaus stefan andreas ursula monika sabine anna jean pierre michel philippe nicolas marie
        nathalie isabelle sophie josé antonio juan manuel carlos maría maria carmen ana laura"""
    )
    family_names: frozenset[str] = _word_set(
        """smith johnson williams brown jones miller davis wilson taylor müller schmidt schneider fischer weber meyer
        wagner becker martin bernard dubois durand moreau laurent lefebvre garcía garcia rodríguez gonzález
        fernández lópez martínez sánchez pérez"""
    )
    street_types: frozenset[str] = _word_set(
        "street st road rd avenue ave lane drive boulevard rue calle avenida"
    )
    mail_providers: frozenset[str] = _word_set(
        "gmail yahoo hotmail outlook icloud gmx orange mail"
    )
    key_prefixes: frozenset[str] = _word_set(
        "akia asia ghp_ gho_ github_pat_ glpat- xoxb- xoxp- sk- sk_live_ aiza eyj"
    )
    # Words that indicate a place, organization, document title or placeholder.
    public_terms: frozenset[str] = _word_set(
        """the new united north south east west saint university company bank city county river museum hotel
        license licence public general version policy terms rights commons placeholder sample"""
    )


class EntityKind(NamedTuple):
    """Detection rules: candidate regex (``proposed``), typical format (``usual``), validator (``test``) and context ``cues``."""

    proposed: re.Pattern[str]
    usual: re.Pattern[str] | None
    test: Callable[[str], int] | None
    cues: frozenset[str]


def _vote_against_if(condition: bool) -> int:
    return AGAINST if condition else ABSTAIN


def _validate_iban(text: str) -> int:
    iban = text.replace(" ", "")
    return (
        FOR
        if int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        else AGAINST
    )


def _validate_secret(text: str) -> int:
    """Vote on whether ``text`` looks like a random key: high entropy, with interleaved letters and digits."""
    entropy = -sum(
        count / len(text) * math.log2(count / len(text))
        for count in Counter(text).values()
    )
    return (
        FOR
        if entropy > 3 and len(re.findall(r"[0-9][A-Za-z]", text)) >= 2
        else _vote_against_if(not extract_digits(text))
    )


ENTITY_KINDS = {
    "email": EntityKind(
        proposed=re.compile(
            r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]+)++"
        ),
        usual=re.compile(r".*\W[a-z]{2,6}"),
        test=None,
        cues=_word_set("email mail write contact courriel correo"),
    ),
    "phone": EntityKind(
        proposed=re.compile(r"[(0-9](?<![\w.+-].)[0-9][0-9 ().-]{5,16}[0-9](?![\w-])"),
        usual=re.compile(r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|0\d(?:[ .]\d\d){4}"),
        test=lambda text: _vote_against_if(not is_phone(text)),
        cues=_word_set(
            "phone tel telephone call mobile cell fax telefon handy téléphone portable teléfono móvil"
        ),
    ),
    "national_id": EntityKind(
        proposed=re.compile(
            r"[0-9](?<![\w-].)[0-9]{2}([ -]?)[0-9]{2}\1[0-9]{4}(?![\w-])"
        ),
        usual=re.compile(r"\d{3}-\d\d-\d{4}"),
        test=lambda text: _vote_against_if(
            bool(re.match(r"000|666|9|...00|.....0000", extract_digits(text)))
        ),
        cues=_word_set("ssn social security taxpayer passport"),
    ),
    "iban": EntityKind(
        proposed=re.compile(
            r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
        ),
        usual=re.compile(r"(?:AT|BE|CH|DE|ES|FR|GB|IE|IT|NL|PT)\d\d.{12,}"),
        test=_validate_iban,
        cues=_word_set("iban account transfer konto compte cuenta"),
    ),
    "birth_date": EntityKind(
        proposed=re.compile(
            r"[0-9](?<!\w.)(?:[0-9]?[./][0-9]{1,2}[./][0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{2})\b"
        ),
        usual=None,
        test=lambda text: _vote_against_if(not re.search(r"(?:19|20)\d\d", text)),
        cues=_word_set(
            "born birth birthday dob geboren geburtsdatum née naissance nacido nacida nacimiento"
        ),
    ),
    "address": EntityKind(
        proposed=re.compile(
            rf"[0-9](?<![\w.-].)[0-9]{{0,4}}(?:,? rue| avenue)?(?: {_CAPITALIZED}){{1,4}}"
        ),
        usual=None,
        test=None,
        cues=_word_set(
            "address live lives living resides adresse wohnt habite dirección vive"
        ),
    ),
    "secret": EntityKind(
        proposed=re.compile(r"(?<![\w/.@-])[A-Za-z0-9_-]{20,}+(?![\w@-])"),
        usual=None,
        test=_validate_secret,
        cues=_word_set(
            "key token secret password passwd bearer credential passwort contraseña"
        ),
    ),
    "name": EntityKind(
        proposed=re.compile(rf"{_CAPITALIZED}(?:(?: [A-Z]\.)?[ -]{_CAPITALIZED})++"),
        usual=None,
        test=lambda text: _vote_against_if(
            len(words := text.split()) > 4 or len(set(words)) < len(words)
        ),
        cues=_word_set(
            "mr mrs ms dr prof dear name named signed herr frau monsieur madame señor señora"
        ),
    ),
}
# Context words that link a cue to a person (e.g. "her phone"), and words that indicate a non-personal value.
PERSONAL_CUES = _word_set("my his her me patient customer applicant mein meine mon")
IMPERSONAL_CUES = _word_set(
    "version order invoice isbn serial commit checksum sha hash build licensed published chapter"
)


class Candidate(NamedTuple):
    """A candidate span with its original text, lowercased words and lowercased context words."""

    span: Span
    text: str
    words: list[str]
    before: list[str]
    after: list[str]

    @classmethod
    def at(cls, span: Span, text: str) -> Self:
        span_text = text[span.start : span.end]
        before = _WORD.findall(
            text[max(0, span.start - _CONTEXT_CHARACTERS) : span.start].lower()
        )
        after = _WORD.findall(text[span.end : span.end + _CONTEXT_CHARACTERS].lower())
        return cls(
            span,
            span_text,
            _WORD.findall(span_text.lower()),
            before[-CONTEXT_WORDS:],
            after[:1],
        )


def _label_usual_format(candidate: Candidate, _: Gazetteers) -> int:
    format_pattern = ENTITY_KINDS[candidate.span.kind].usual
    return (
        FOR if format_pattern and format_pattern.fullmatch(candidate.text) else ABSTAIN
    )


def _label_valid_value(candidate: Candidate, _: Gazetteers) -> int:
    validator = ENTITY_KINDS[candidate.span.kind].test
    return validator(candidate.text) if validator else ABSTAIN


def _label_given_name(candidate: Candidate, lists: Gazetteers) -> int:
    if candidate.span.kind == "secret":
        return (
            FOR
            if candidate.text.lower().startswith(tuple(lists.key_prefixes))
            else ABSTAIN
        )
    return (
        FOR
        if candidate.span.kind == "name" and candidate.words[0] in lists.given_names
        else ABSTAIN
    )


def _label_gazetteer_match(candidate: Candidate, lists: Gazetteers) -> int:
    gazetteer_by_kind = {
        "name": lists.family_names,
        "address": lists.street_types,
        "email": lists.mail_providers,
    }
    return (
        ABSTAIN
        if gazetteer_by_kind.get(candidate.span.kind, frozenset()).isdisjoint(
            candidate.words
        )
        else FOR
    )


def _label_context_cue(candidate: Candidate, _: Gazetteers) -> int:
    return (
        ABSTAIN
        if ENTITY_KINDS[candidate.span.kind].cues.isdisjoint(candidate.before)
        else FOR
    )


LABELERS: dict[str, Callable[[Candidate, Gazetteers], int]] = {
    "usual_form": _label_usual_format,
    "valid_value": _label_valid_value,
    "listed_start": _label_given_name,
    "listed_word": _label_gazetteer_match,
    "public_term": lambda candidate, lists: _vote_against_if(
        not lists.public_terms.isdisjoint(candidate.words)
    ),
    "cue": _label_context_cue,
    "personal_cue": lambda candidate, _: (
        ABSTAIN
        if PERSONAL_CUES.isdisjoint(candidate.before)
        else _label_context_cue(candidate, _)
    ),
    "impersonal_context": lambda candidate, _: _vote_against_if(
        not IMPERSONAL_CUES.isdisjoint(candidate.before)
    ),
}


def find_candidates(
    text: str, certain_spans: list[Span], lists: Gazetteers
) -> Iterator[Candidate]:
    """Yield each match of an entity kind's candidate regex that does not overlap ``certain_spans``."""
    covered_mask = bytearray(len(text))
    for span in certain_spans:
        covered_mask[span.start : span.end] = b"\1" * (span.end - span.start)

    should_scan = dict.fromkeys(ENTITY_KINDS, has_digit(text))
    should_scan |= {
        "name": True,
        "secret": True,
        "email": "at]" in text or "at)" in text,
    }
    for kind in filter(should_scan.get, ENTITY_KINDS):
        for match in ENTITY_KINDS[kind].proposed.finditer(text):
            start = _find_name_start(match, lists) if kind == "name" else match.start()
            if covered_mask.find(1, start, match.end()) < 0:
                yield Candidate.at(Span(kind, start, match.end()), text)


def votes(candidate: Candidate, lists: Gazetteers) -> list[int]:
    return [labeler(candidate, lists) for labeler in LABELERS.values()]


def features(candidate: Candidate, labeler_votes: list[int]) -> Features:
    """Build hashed features from the votes, plus shape, words and context so the classifier can generalize."""
    shape = re.sub(r"[^\W\d]+", "a", re.sub(r"\d", "9", candidate.text))
    feature_names = (
        f"form {shape}",
        f"votes {labeler_votes}",
        *(
            f"vote {labeler} {vote}"
            for labeler, vote in zip(LABELERS, labeler_votes, strict=True)
        ),
        *{f"word {word}" for word in candidate.words},
        *{f"before {word}" for word in candidate.before},
        *(f"after {word}" for word in candidate.after),
    )
    return Features.hashed(
        f"{candidate.span.kind} {name}".encode() for name in feature_names
    )


def _find_name_start(match: re.Match[str], lists: Gazetteers) -> int:
    """Return the name's start offset, skipping capitalized words before a given name or up to and including a title."""
    offset = 0
    for word in list(_WORD.finditer(match[0]))[:-1]:
        if word[0].lower() in lists.given_names:
            return match.start() + word.start()
        if word[0].lower() in ENTITY_KINDS["name"].cues:
            offset = word.end() + 1
    return match.start() + offset
