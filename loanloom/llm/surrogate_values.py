"""Column expressions that generate surrogate values and format them to match the original mention.

An entity is identified by its canonical value, which ignores case and, for numbers, separators. Surrogates are
generated from canonical values, so all variants of an entity map to the same surrogate.
"""

import hashlib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanloom.functions.sql import bind, literal_array
from loanloom.llm.entities import luhn_checksum
from loanloom.llm.people import GIVEN_NAMES, HAN_FAMILY_NAMES


@dataclass(frozen=True)
class Script:
    """A script's lowercase letter range, and the consonants, vowels and suffixes used to generate names."""

    letters: str
    consonants: str
    vowels: str
    female_ending: str
    male_ending: str
    family_endings: str

    @property
    def syllables(self) -> list[str]:
        return [
            consonant + vowel for consonant in self.consonants for vowel in self.vowels
        ]


# These family name suffixes are preserved; they mark gender in Slavic and Greek names.
SCRIPTS = {
    "cyrillic": Script(
        "а-ӿ",
        "бвгдзклмнпрст",
        "аеиоу",
        "на",
        "н",
        "ова|ева|ина|ская|ов|ев|ин|ский|енко",
    ),
    "greek": Script(
        "ά-ώ", "βγδθκλμνπρτ", "αειο", "να", "νης", "πούλου|όπουλος|ου|ος|ης|η"
    ),
    "arabic": Script("ء-ي", "بتجدرزسفقكلمن", "اوي", "ة", "ر", "ي"),
    "latin": Script(
        "a-zß-ɏ", "bdfgklmnprstv", "aeiou", "na", "rt", "ova|ov|ska|ski|son|dóttir|ez"
    ),
}

# Number of attempts that sample a real given name before falling back to a synthetic one.
LISTED_NAME_ATTEMPTS = 2
# A format can run out of unused values, so surrogates get longer from this attempt on to guarantee termination.
SAME_LENGTH_ATTEMPTS = 8

_SEPARATED_KINDS = ("phone", "card", "national_id", "iban")
# Country calling codes (ITU-T E.164): one- and two-digit codes are enumerated; all others have three digits.
_COUNTRY_CODE_PATTERN = (
    r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
)
_DIALLING_PREFIX_PATTERN = f"{_COUNTRY_CODE_PATTERN}|^0"
_SECRET_PREFIX_PATTERN = "^(?:a[ks]ia|gh[pousr]_|sk[_-](?:live_|test_)?|xox[abp]-)"
_SHA256_BLOCK_BYTES = 64


def canonicalize_mention(kind: Column, mention: Column) -> Column:
    """Normalize a mention to its canonical value. Phone numbers are stripped of their country code or leading 0."""
    compact = F.lower(F.regexp_replace(mention, r"[^\p{Alnum}]", ""))
    phone_number = F.regexp_replace(mention, r"[^+\d]", "")
    national_number = F.when(
        kind == "phone", F.regexp_replace(phone_number, _DIALLING_PREFIX_PATTERN, "")
    )
    return national_number.when(kind.isin(*_SEPARATED_KINDS), compact).otherwise(
        F.lower(mention)
    )


def hmac_sha256(key: bytes, message: Column) -> Column:
    """Compute the HMAC-SHA256 (RFC 2104) of ``message`` as a hex string."""
    block = (
        hashlib.sha256(key).digest() if len(key) > _SHA256_BLOCK_BYTES else key
    ).ljust(_SHA256_BLOCK_BYTES, b"\0")
    inner, outer = (F.lit(bytes(byte ^ pad for byte in block)) for pad in (0x36, 0x5C))
    return F.sha2(
        F.concat(outer, F.unhex(F.sha2(F.concat(inner, message.cast("binary")), 256))),
        256,
    )


def generate_surrogate(
    kind: Column, value: Column, gender: Column, seed: Column, attempt: Column
) -> Column:
    """Generate a canonical surrogate from ``seed`` with the same kind, script, gender and format as ``value``."""
    by_kind = {
        "name": _generate_name(value, gender, seed, attempt),
        "email": _randomize_characters(
            value, seed, kept_tail=F.length(F.substring_index(value, ".", -1))
        ),
        "card": bind(
            _randomize_characters(
                F.left(value, F.length(value) - 1), seed, kept_head=1
            ),
            _with_luhn_digit,
        ),
        "iban": bind(_randomize_characters(value, seed, kept_head=2), _with_iban_check),
        "ipv4": F.array_join(
            F.transform(
                F.split(value, r"\."), lambda octet, i: _generate_octet(octet, seed, i)
            ),
            ".",
        ),
        "street": _generate_street_address(value, seed),
        "secret": _randomize_characters(
            value,
            seed,
            kept_head=F.length(F.regexp_extract(value, _SECRET_PREFIX_PATTERN, 0)),
        ),
    }
    surrogate = F.coalesce(
        _case_when(kind, by_kind), _randomize_characters(value, seed)
    )
    extra_digits = F.left(
        F.regexp_replace(seed, r"\D", ""), attempt + 1 - SAME_LENGTH_ATTEMPTS
    )
    return F.regexp_replace(
        surrogate, "^(?<own>[^@]*)", F.concat(F.lit("${own}"), extra_digits)
    )


def format_surrogate(kind: Column, mention: Column, surrogate: Column) -> Column:
    """Format ``surrogate`` with the separators, casing and, for phone numbers, country code of ``mention``."""

    def strip_separators(text: Column) -> Column:
        return F.regexp_replace(text, r"[^\p{Alnum}]", "")

    def restore_separators(compact: Column) -> Column:
        def replace_char(char: Column, index: Column) -> Column:
            new_char = F.substring(
                compact, F.length(strip_separators(F.left(mention, index + 1))), 1
            )
            return F.when(char.rlike(r"\p{Alnum}"), F.upper(new_char)).otherwise(char)

        return F.concat(
            _map_characters(mention, replace_char),
            F.substr(compact, F.length(strip_separators(mention)) + 1),
        )

    def restore_case(char: Column, index: Column) -> Column:
        return F.when(
            F.substring(mention, index + 1, 1).rlike(r"\p{Lu}"), F.upper(char)
        ).otherwise(char)

    country_code = F.left(
        strip_separators(mention),
        F.length(strip_separators(mention))
        - F.length(canonicalize_mention(kind, mention)),
    )
    return (
        F.when((kind == "name") & (mention == F.upper(mention)), F.upper(surrogate))
        .when(kind.isin("name", "street"), F.initcap(surrogate))
        .when(
            kind.isin(*_SEPARATED_KINDS),
            bind(F.concat(country_code, surrogate), restore_separators),
        )
        .otherwise(_map_characters(surrogate, restore_case))
    )


def _draw(seed: Column, salt: Column | str, n_choices: Column | int) -> Column:
    return F.pmod(F.xxhash64(seed, F.lit(salt)), F.lit(n_choices)).cast("int")


def _seeded_choice(seed: Column, salt: Column | str, options: Sequence[str]) -> Column:
    return F.expr(literal_array(options))[_draw(seed, salt, len(options))]


def _case_when(key: Column, cases: Mapping[str, Column]) -> Column:
    return F.coalesce(*[F.when(key == name, result) for name, result in cases.items()])


def _map_characters(text: Column, func: Callable[[Column, Column], Column]) -> Column:
    return F.array_join(F.transform(F.split(text, ""), func), "")


def _randomize_characters(
    value: Column,
    seed: Column,
    kept_head: Column | int = 0,
    kept_tail: Column | int = 0,
) -> Column:
    """Randomize digits and letters, preserving each letter's script. Hexadecimal values stay hexadecimal."""

    def replace_char(char: Column, index: Column) -> Column:
        is_preserved = (index < kept_head) | (index >= F.length(value) - kept_tail)
        alphabet = F.when(is_preserved, char).when(char.rlike(r"\d"), "0123456789")
        alphabet = alphabet.when(
            char.rlike("[a-f]") & value.rlike("^[0-9a-f:]+$"), "abcdef"
        )
        for script in SCRIPTS.values():
            alphabet = alphabet.when(
                char.rlike(f"[{script.letters}]"), script.consonants + script.vowels
            )
        return bind(
            alphabet.otherwise(char),
            lambda chars: F.substring(
                chars, _draw(seed, index, F.length(chars)) + 1, 1
            ),
        )

    return _map_characters(value, replace_char)


def _generate_octet(octet: Column, seed: Column, index: Column) -> Column:
    """Generate a number from 1 to 254 with the same number of digits as ``octet``."""
    bounds = F.expr("array(1, 10, 100, 255)")
    start = bounds[F.length(octet) - 1]
    stop = bounds[F.length(octet)]
    return (start + _draw(seed, index, stop - start)).cast("string")


def _generate_street_address(value: Column, seed: Column) -> Column:
    """Generate a synthetic address, preserving the house number's length and the street type."""
    min_number = F.pow(10, F.length(F.substring_index(value, " ", 1)) - 1).cast("int")
    number = (min_number + _draw(seed, "house", 9 * min_number)).cast("string")
    name = F.concat(
        *[
            _seeded_choice(seed, position, SCRIPTS["latin"].syllables)
            for position in ("first", "middle", "last")
        ]
    )
    return F.concat_ws(" ", number, name, F.substring_index(value, " ", -1))


def _with_luhn_digit(digits: Column) -> Column:
    return F.concat(
        digits,
        F.pmod(-luhn_checksum(F.concat(digits, F.lit("0"))), F.lit(10)).cast("string"),
    )


def _with_iban_check(iban: Column) -> Column:
    country = F.left(iban, F.lit(2))
    account = F.substr(iban, F.lit(5))
    digits = _map_characters(
        F.concat(account, country, F.lit("00")), lambda char, _: F.conv(char, 36, 10)
    )
    remainder = F.aggregate(
        F.split(digits, ""),
        F.lit(0),
        lambda acc, digit: (acc * 10 + digit.cast("int")) % 97,
    )
    return F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"), account)


def _generate_name(
    value: Column, gender: Column, seed: Column, attempt: Column
) -> Column:
    """Generate a given name of the same gender, or a family name with the same suffix. Later attempts are longer."""

    def generate_for_script(name: str, script: Script) -> Column:
        positions = F.sequence(F.lit(0), F.lit(1) + F.floor(attempt / 2))
        stem = F.array_join(
            F.transform(positions, lambda i: _seeded_choice(seed, i, script.syllables)),
            "",
        )
        given_names = {}
        for sex, suffix in (
            ("female", script.female_ending),
            ("male", script.male_ending),
        ):
            listed_name = F.lower(
                _seeded_choice(seed, "listed", GIVEN_NAMES[name, sex])
            )
            given_names[sex] = F.when(
                attempt < LISTED_NAME_ATTEMPTS, listed_name
            ).otherwise(F.concat(stem, F.lit(suffix)))
        family_suffix = F.regexp_extract(value, f"(?:{script.family_endings})$", 0)
        return F.coalesce(
            _case_when(gender, given_names),
            F.concat(
                stem, _seeded_choice(seed, "last", script.consonants), family_suffix
            ),
        )

    script_cases = [
        F.when(value.rlike(f"^[{script.letters}]"), generate_for_script(name, script))
        for name, script in SCRIPTS.items()
    ]
    han_case = F.when(
        value.rlike(r"^\p{IsHan}"), _generate_han_name(value, gender, seed, attempt)
    )
    return F.coalesce(
        *script_cases, han_case, generate_for_script("latin", SCRIPTS["latin"])
    )


def _generate_han_name(
    value: Column, gender: Column, seed: Column, attempt: Column
) -> Column:
    """Generate a full Han name of the same gender and length. Repeated collisions produce longer names."""

    def choose_char(index: Column) -> Column:
        female, male = (
            _seeded_choice(seed, index, GIVEN_NAMES["han", sex])
            for sex in ("female", "male")
        )
        return F.when(gender == "female", female).otherwise(male)

    given_chars = F.transform(
        F.sequence(F.lit(2), F.length(value) + F.floor(attempt / 3)), choose_char
    )
    return F.concat(
        _seeded_choice(seed, "family", HAN_FAMILY_NAMES), F.array_join(given_chars, "")
    )
