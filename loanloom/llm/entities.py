"""Detect PII and secrets with regular expressions that run inside the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanloom.llm.people import END, LETTERS, NAME_PATTERN, START, build_name_pattern

# Street name suffixes used in English-language addresses.
STREET_TYPES = "Avenue Ave Boulevard Blvd Drive Lane Road Rd Street Terrace".split()

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"

# One regex per entity type. If several match, the first takes precedence.
PII_PATTERNS = {
    "email": rf"[{LETTERS}\d][{LETTERS}\d._%+-]{{0,63}}+@(?:[{LETTERS}\d-]{{1,63}}+\.){{1,8}}[{LETTERS}]{{2,24}}",
    "iban": r"[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?",
    # Exclude prefixes 14 to 21, which start sequences of years and microsecond timestamps but not card numbers.
    "card": r"(?!1[4-9]|2[01])(?:\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}|(?<!\d\.)\d{15,19})",
    "national_id": r"\d{3}-\d\d-\d{4}",
    "ipv4": rf"(?<!\d\.){_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}(?!\.\d)",
    "hex_address": (
        r"\p{XDigit}{1,4}+(?::\p{XDigit}{1,4}+){5,7}"
        r"|\p{XDigit}{4}(?::\p{XDigit}{1,4}+){0,5}:(?::\p{XDigit}{1,4}+){1,6}"
    ),
    "phone": (
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}[ .-]?(?:\(\d{1,4}\) ?)?\d(?:[ .-]?\d){6,11}"
        r"|(?<!\d[ .,])(?:[2-9]\d\d \d{3} \d{4}|0[1-9]\d{1,3}[ -]\d{3,4}[ -]?\d{3,4}|0[1-9](?: \d\d){4})(?! \d)"
    ),
    "street": rf"[1-9]\d{{0,4}}+ (?:{NAME_PATTERN} ){{1,3}}(?:{'|'.join(STREET_TYPES)})",
    # Standalone 40- or 64-digit hex strings are commit hashes or file digests, as are 32-digit ones labelled as such.
    "secret": (
        r"(?=\p{XDigit}{32})(?<!(?i:md5|hash|checksum|commit|etag)\W{1,3})\p{XDigit}{32}"
        r"|A[KS]IA[A-Z\d]{16}|(?:gh[pousr]_|sk[_-]|xox[abp]-)(?=[\w-]{0,40}\d)[\w-]{20,200}+"
    ),
}

# Every match has one of these markers in its first word, so ordinary words are rejected without trying each pattern.
_PII_LOOKAHEAD = r"(?=[^\s\d@:]{0,64}+[\d@:]|A[KS]IA)"

# Values assigned to credential keys are also secrets. A value preceded by a space must not look like a plain word.
_SECRET_ASSIGNMENT_PATTERN = (
    r"""(?:(?<=[="'])|(?=[A-Za-z]{0,40}+(?:\d|[!#$%&*@^_]\w))(?<=[: ]))(?:"""
    r"""(?<=(?i:password|passwd|pwd)(?:["']? ?[=:] ?| is )["']?)[^\s"'<>]{5,200}[^\s"'<>.,;:)»]"""
    r"""|(?<=(?i:secret|token|(?:api|secret|access)_?key)["']? ?[=:] ?["']?)[\w+/-]{8,200}+)"""
)


def build_mention_pattern(names: Column) -> Column:
    """Build a regex for all entity mentions in a text. Each of ``names`` matches anywhere, even on its own."""
    pii_pattern = f"{START}(?:{_SECRET_ASSIGNMENT_PATTERN}|{_PII_LOOKAHEAD}(?:{'|'.join(PII_PATTERNS.values())})){END}"
    return F.concat_ws("|", F.lit(pii_pattern), build_name_pattern(names))


def classify_mention(mention: Column, is_name: Column) -> Column:
    """Return the entity type (``name`` or a ``PII_PATTERNS`` key), or null for a card number failing the Luhn check."""
    type_matches = [
        F.when(mention.rlike(f"^(?:{pattern})$"), entity_type)
        for entity_type, pattern in PII_PATTERNS.items()
    ]
    is_invalid_card = mention.rlike(f"^(?:{PII_PATTERNS['card']})$") & (
        luhn_checksum(F.regexp_replace(mention, r"\D", "")) % 10 != 0
    )
    return F.when(is_name, "name").when(
        ~is_invalid_card, F.coalesce(*type_matches, F.lit("secret"))
    )


def luhn_checksum(digits: Column) -> Column:
    """Compute the Luhn checksum, which is a multiple of ten for a valid card number."""
    weighted_digits = F.transform(
        F.split(F.reverse(digits), ""),
        lambda digit, i: digit.try_cast("int") * (1 + i % 2),
    )
    return F.aggregate(
        weighted_digits,
        F.lit(0),
        lambda acc, x: acc + F.when(x > 9, x - 9).otherwise(x),
    )
