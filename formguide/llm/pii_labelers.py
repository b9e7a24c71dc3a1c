"""PII types, the regex recognisers that find candidate spans, and the labeling functions that vote on them."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from formguide.llm.arrays import total

# Gazetteers: common given names, surnames, and words that indicate a phrase is not a person's name.
GIVEN_NAMES = (
    "Ahmed Alice Ana Andrea Anna Antonio Barbara Bob Carlos Carmen Charles Claire Daniel David Elena Elizabeth Emily "
    "Emma Fatima Francisco François George Hans Helen Isabel Jacques James Jane Javier Jean Jennifer Jessica John "
    "José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lucía Luis Manuel Margaret Maria María Marie Mark Mary "
    "Michael Michel Mohammed Monika Nathalie Olivia Patricia Paul Peter Philippe Pierre Priya Richard Robert Sabine "
    "Sarah Sophie Stefan Susan Thomas Ursula Wei William Wolfgang"
).split()
SURNAMES = (
    "Anderson Becker Bernard Brown Chen Davis Doe Dubois Dupont Durand Fernández Fischer García Garcia Gómez González "
    "Hernández Hoffmann Jackson Johnson Jones Khan Kim Kumar Laurent Lee Lefebvre López Martin Martínez Meyer Miller "
    "Moore Moreau Müller Nguyen Patel Pérez Petit Rodríguez Sánchez Schmidt Schneider Schulz Singh Smith Taylor "
    "Thompson Wagner Wang Weber White Williams Wilson Zhang"
).split()
NON_PERSON_WORDS = (
    "Airport Avenue Bank Church College Company Corporation Foundation Hospital Hotel Inc Institute License Ltd Museum "
    "Park Road School Station Street The University"
).split()
# Honorifics, street suffixes, and common access key prefixes.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sra".split()
STREET_SUFFIXES = "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Square Street Terrace Way".split()
KEY_PREFIXES = "AKIA ASIA AIza ghp_ gho_ sk-live- sk_live_ xoxb- xoxp-".split()
# Negative context words: a number or name that follows one is rarely PII.
COUNTER_CUES = (
    "article build chapter figure invoice isbn order part release section serial sku tracking version"
).split()


def _any_of(words: list[str]) -> str:
    return f"(?:{'|'.join(words)})"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _has_digit_count(min_digits: int, max_digits: int) -> Callable[[Column], Column]:
    return lambda value: F.length(_extract_digits(value)).between(
        min_digits, max_digits
    )


def _matches(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(pattern)


def _always_true(_: Column) -> Column:
    return F.lit(True)


def _passes_luhn(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    return (
        total(
            F.transform(
                F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0), luhn_term
            )
        )
        % 10
        == 0
    )


def _has_valid_octets(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        number = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.regexp_extract_all(
        F.regexp_replace(value, "^(.{4})(.*)", "$2$1"), F.lit("[A-Z0-9]"), 0
    )
    return F.aggregate(rotated, F.lit(0), update_remainder) == 1


@dataclass(frozen=True)
class PatternRecogniser:
    """A regex ``pattern`` whose ``plausible`` matches become candidate PII spans of type ``kind``.

    Only texts that pass the ``trigger`` prefilter can match. ``well_formed``, ``listed`` and ``cues``
    configure the format, gazetteer and context labelers; ``well_formed`` may return null to abstain.
    Well-formed spans from a ``base`` recogniser count as PII regardless of the other votes.
    """

    kind: str
    pattern: str
    trigger: str
    well_formed: Callable[[Column], Column]
    listed: str
    cues: str
    plausible: Callable[[Column], Column] = _always_true
    base: bool = False


# Quantifiers are possessive and matches start only where they can succeed. This gives the same results as
# the naive patterns, without their quadratic backtracking and deep recursion on long alphanumeric runs.
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_CAPITALISED = r"\p{Lu}\p{Ll}++"
_CARD_ISSUERS = "^(?:3[47]|4|5[1-5]|6011)"
_CARD_CUES = "amex|card|carte|karte|kreditkarte|mastercard|tarjeta|visa"
_PHONE_CUES = "call|cell|fax|mobile|phone|tel|telefon|teléfono|téléphone|telephone"
_SECRET_CUES = "api_?key|key|passwd|password|pwd|secret|token"
RECOGNISERS = (
    PatternRecogniser(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        trigger="at_sign",
        well_formed=_always_true,
        listed=r"(?i)\.(?:com|de|edu|es|fr|gov|io|net|org|uk)$",
        cues="contact|correo|courriel|e-?mail|kontakt|mail|write",
        base=True,
    ),
    PatternRecogniser(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        trigger="digit",
        well_formed=_has_valid_octets,
        listed=r"^(?:10|172\.(?:1[6-9]|2[0-9]|3[01])|192\.168)\.",
        cues="address|client|host|ip|login|server",
        base=True,
    ),
    PatternRecogniser(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        trigger="digit",
        well_formed=_passes_luhn,
        listed=_CARD_ISSUERS,
        cues=_CARD_CUES,
        plausible=_has_digit_count(12, 19),
        base=True,
    ),
    PatternRecogniser(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        trigger="digit",
        well_formed=_always_true,
        listed=r"^\+(?:1|33|34|44|49|52|61|81|86|91)",
        cues=_PHONE_CUES,
        plausible=_has_digit_count(9, 15),
        base=True,
    ),
    # A card number next to another number (e.g. its expiry date), which the base pattern merges into one match.
    PatternRecogniser(
        "card",
        r"(?=[0-9]{13})(?:(?<=[0-9] )[0-9]{13,19}+(?![0-9])|(?<![0-9])[0-9]{13,19}+(?= [0-9]))",
        trigger="digit",
        well_formed=_passes_luhn,
        listed=_CARD_ISSUERS,
        cues=_CARD_CUES,
    ),
    PatternRecogniser(
        "phone",
        r"(?=[(0-9])(?<![\w.+-])(?<![0-9] )(?:\([0-9]{3,4}\) ?|[0-9]{3,4}[ .-])[0-9]{3,4}[ .-][0-9]{4}(?![\w-])",
        trigger="digit",
        well_formed=_matches(
            r"^(?:\([0-9]+\) ?[0-9]+[ -]|[0-9]+([ .-])[0-9]+\1)[0-9]+$"
        ),
        listed=r"^\(?(?:020|030|202|206|212|213|305|310|312|415|555|617|646|702|713|718)\b",
        cues=_PHONE_CUES,
    ),
    PatternRecogniser(
        "national_id",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        trigger="digit",
        well_formed=_matches("^(?!000|666|9)...-(?!00)..-(?!0000)"),
        listed="^(?:[0-6]|7[0-6]|77[0-2])",
        cues="social security|ssn|tax id",
    ),
    PatternRecogniser(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
        trigger="digit",
        well_formed=_passes_mod_97,
        listed="^(?:AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|NL|NO|PL|PT|SE)",
        cues="account|compte|cuenta|iban|konto",
    ),
    PatternRecogniser(
        "address",
        rf"[0-9](?<![^\s(:].)[0-9]{{0,4}}+ (?:{_CAPITALISED} ){{1,3}}{_any_of(STREET_SUFFIXES)}\b",
        trigger="digit",
        well_formed=_matches("^[1-9]"),
        listed=rf" {_any_of(STREET_SUFFIXES)}$",
        cues="address|deliver|lives|resides|ship",
    ),
    PatternRecogniser(
        "secret",
        r"(?<![\w+/-])[\w+/-]{16,}+",
        trigger="digit",
        well_formed=lambda value: F.when(value.rlike("[a-z]{4}[/_-][a-z]{4}"), False),
        listed=f"^{_any_of(KEY_PREFIXES)}",
        cues=_SECRET_CUES,
        plausible=lambda value: value.rlike("[0-9]") & value.rlike("[A-Za-z]"),
    ),
    PatternRecogniser(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!(?:{_any_of(TITLES)}|Dear)\b)"
        rf"{_CAPITALISED}(?: \p{{Lu}}\.)?(?: {_CAPITALISED}){{1,2}}",
        trigger="anything",
        well_formed=lambda value: F.when(value.contains("."), True),
        listed=rf"(?:^| ){_any_of(GIVEN_NAMES)} ",
        cues="|".join(
            [
                *TITLES,
                "author",
                "dear",
                "heiße",
                "m'appelle",
                "me llamo",
                "name",
                "regards",
                "signed",
            ]
        ),
    ),
)
LABELERS = (
    "strict_format",
    "loose_format",
    "filler",
    "gazetteer",
    "surname",
    "impersonal",
    "cue",
    "counter_cue",
)


def evaluate_triggers(text: Column) -> Column:
    """Return a struct of cheap prefilter flags that let most texts skip most patterns."""
    triggers = {
        "at_sign": text.contains("@"),
        "digit": text.rlike("[0-9]"),
        "anything": F.lit(True),
    }
    return F.struct(*(condition.alias(name) for name, condition in triggers.items()))


def votes(recogniser: PatternRecogniser, value: Column, left_context: Column) -> Column:
    """Return the ``LABELERS`` votes for a span's ``value`` and ``left_context``: 1 (PII), -1 (not) or 0 (abstain)."""

    def preceded_by(cue_pattern: str) -> Column:
        return left_context.rlike(
            rf"(?iu)(?<!\p{{L}})(?:{cue_pattern})(?:\P{{L}}+\p{{L}}{{1,6}}){{0,2}}\P{{L}}*$"
        )

    votes_by_labeler = {
        "strict_format" if recogniser.base else "loose_format": recogniser.well_formed(
            value
        ).cast("int")
        * 2
        - 1,
        "filler": F.when(value.rlike(r"^(\p{L}+) \1\b|^\W*+(\w)(?:\W*+\2)++$"), -1),
        "gazetteer": F.when(value.rlike(recogniser.listed), 1),
        "surname": F.when(value.rlike(f" {_any_of(SURNAMES)}$"), 1),
        "impersonal": F.when(
            value.rlike(rf"^\D*\b{_any_of(NON_PERSON_WORDS)}(?: |$)"), -1
        ),
        "cue": F.when(preceded_by(recogniser.cues), 1),
        "counter_cue": F.when(preceded_by(_any_of(COUNTER_CUES)), -1),
    }
    return F.array(
        *(
            F.coalesce(votes_by_labeler.get(labeler, F.lit(0)), F.lit(0))
            for labeler in LABELERS
        )
    )
