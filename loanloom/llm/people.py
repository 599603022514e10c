"""Person name detection using regular expressions that run in the JVM.

A name is detected by a preceding title or introductory phrase, or by containing a common given or family name.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names by script and gender, used both to detect the start of a name and as surrogates.
GIVEN_NAMES = {
    ("latin", "female"): (
        "Alice Amelia Barbara Camille Carmen Charlotte Claire Elizabeth Emily Emma Fatima Isabel Jane Jennifer "
        "Jessica Julia Karen Laura Linda Lucía Margaret Maria María Mary Olivia Patricia Priya Sarah Sophie Susan"
    ).split(),
    ("latin", "male"): (
        "Ahmed Andrew Antonio Bob Carlos Charles Daniel David François George Hans Jacques James Javier John "
        "Joseph José Juan Jürgen Klaus Matthew Michael Miguel Mohammed Paul Peter Pierre Richard Robert Thomas William"
    ).split(),
    (
        "cyrillic",
        "female",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    (
        "greek",
        "female",
    ): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία".split(),
    (
        "greek",
        "male",
    ): "Βασίλης Γεώργιος Γιάννης Δημήτρης Κώστας Νίκος Παναγιώτης".split(),
    ("arabic", "female"): "خديجة زينب سارة عائشة فاطمة ليلى مريم".split(),
    ("arabic", "male"): "أحمد إبراهيم حسين خالد عبدالله محمد محمود مصطفى يوسف".split(),
    ("han", "female"): list("丽娜娟婷敏燕玲秀芳英静"),
    ("han", "male"): list("伟军刚勇强明杰洋涛磊超"),
}

# Common family names that are not also ordinary words.
FAMILY_NAMES = (
    "Anderson Davis Dubois Fernández García Garcia González Hernández Huang Ivanov Johnson Jones Khan Kumar Liu López "
    "Martínez Müller Nguyen Patel Rodriguez Rodríguez Rossi Sato Schmidt Silva Singh Smith Suzuki Tanaka Taylor Wang "
    "Williams Wilson Yang Zhang Zhao Zhou"
).split()
HAN_FAMILY_NAMES = "王李张刘陈杨赵吴孙徐朱郭"

# Titles and introductory phrases, keyed by the gender they imply.
TITLE_PATTERNS = {
    "female": r"Mrs\.?|Ms\.?|(?<!n['’]t |[Nn]ever |[Tt]o )Miss|Frau|Mme\.?|Madame|Sra\.|Señora|Госпожа|Κυρία",
    "male": r"Mr\.?|Herr|Monsieur|Sr\.|Señor|Господин|Κύριος",
    "unknown": r"Dr\.?|Prof\.|My name is|Signed by|Written by",
}

# Capitalised words that are never treated as part of a name.
_NAME_STOPWORDS = (
    "After Also Although An And Are As Ask At Because Before But By Call Coach Contact Dear Did Does Finally For From "
    "Has He Hello Hi However If In Is It Judge Later Meanwhile Now Of On Once Only Or Our Out President Professor "
    "Senator She Since So Tell Thanks That The Then They This To Today Until Was We When While Why With Yesterday "
    "Yet You Your"
).split()

# Latin, Greek, Cyrillic and Arabic letters, for word boundary checks. Scripts written without spaces are excluded
# so that an entity directly adjacent to them still matches.
LETTERS = r"A-Za-zÀ-ÖØ-öø-ɏΆ-ӿء-ي"
START = rf"(?<![{LETTERS}\d])"
END = rf"(?![{LETTERS}\d])"

_NAME_PART_PATTERN = r"(?:Ma?c|[OD]['’])?\p{Lu}\p{Ll}{1,30}+"
NAME_PATTERN = rf"{_NAME_PART_PATTERN}(?:-{_NAME_PART_PATTERN})?"
_UPPERCASE_NAME_PATTERN = r"(?:[OD]['’])?\p{Lu}{2,30}+(?:-\p{Lu}{2,30}+)?"
_HAN_CHAR_PATTERN = r"\p{IsHan}"

_ANY_TITLE_PATTERN = "|".join(TITLE_PATTERNS.values())
_NAME_WORD_PATTERN = rf"(?!(?i:{'|'.join(_NAME_STOPWORDS)}){END}|(?:{_ANY_TITLE_PATTERN}) )(?:{NAME_PATTERN}|{_UPPERCASE_NAME_PATTERN}){END}"
_NAME_SEPARATOR_PATTERN = r" (?:\p{Lu}\. ){0,2}(?:(?:van|von|de|da|di) (?:der |la )?)?"


def _build_given_name_pattern(*scripts: str) -> str:
    return "|".join(
        name
        for (script, _), names in GIVEN_NAMES.items()
        if script in scripts
        for name in names
    )


_CASED_GIVEN = _build_given_name_pattern("latin", "cyrillic", "greek")
_FAMILY = "|".join(FAMILY_NAMES)
# Cheap prefilter that rejects most positions: in a cased script, a name starts with two nearby capitalised words.
_NAME_LOOKAHEAD = rf"(?=\p{{Lu}}[^ ]{{1,64}}+ (?:\p{{Lu}}|v[ao]n |d[aei] \p{{Lu}}|de la \p{{Lu}}|name is |by )){START}"
_CASED_PERSON_PATTERN = (
    rf"{_NAME_LOOKAHEAD}(?:(?:(?:{_ANY_TITLE_PATTERN}) ){{1,3}}{_NAME_WORD_PATTERN}(?:{_NAME_SEPARATOR_PATTERN}{_NAME_WORD_PATTERN})?"
    rf"|(?:(?iu:{_CASED_GIVEN}){_NAME_SEPARATOR_PATTERN}(?=\p{{Lu}})){{1,3}}{_NAME_WORD_PATTERN}"
    rf"|{_NAME_WORD_PATTERN}{_NAME_SEPARATOR_PATTERN}(?=\p{{Lu}})(?iu:{_FAMILY}){END})"
)
_ARABIC_GIVEN_NAME_PATTERN = _build_given_name_pattern("arabic")
_ARABIC_PERSON_PATTERN = rf"{START}(?:(?:{_ARABIC_GIVEN_NAME_PATTERN}) (?:بنت? )?){{1,3}}(?:{_ARABIC_GIVEN_NAME_PATTERN}|ال[ء-ي]{{2,20}}+|علي|حسن){END}"
# After a numeral, the same characters are measure words rather than family names, as in "one sheet".
_HAN_PERSON_PATTERN = (
    rf"(?=[{HAN_FAMILY_NAMES}])(?:(?<=我叫|名叫|姓名[:：])|(?=.{_HAN_CHAR_PATTERN}{{1,2}}(?:先生|女士|小姐|教授|医生)))"
    rf".(?:(?![先女小教医的是和]){_HAN_CHAR_PATTERN}|小(?!姐)){{1,2}}"
    rf"|(?<![一两三几这那每\d主紧扩])[{HAN_FAMILY_NAMES}](?:[小晓建志文]|{_build_given_name_pattern('han')})?(?:{_build_given_name_pattern('han')})"
)
_UNCASED_LETTER_PATTERN = "[ء-ي一-鿿]"


def extract_person_names(text: Column) -> Column:
    """Extract the distinct person names detectable from the text alone, including their titles."""
    cased = F.regexp_extract_all(text, F.lit(_CASED_PERSON_PATTERN), 0)
    uncased = F.regexp_extract_all(
        text, F.lit(f"{_ARABIC_PERSON_PATTERN}|{_HAN_PERSON_PATTERN}"), 0
    )
    return F.array_distinct(
        F.when(text.rlike(_UNCASED_LETTER_PATTERN), F.concat(cased, uncased)).otherwise(
            cased
        )
    )


def extract_candidate_names(text: Column) -> Column:
    """Extract distinct full-name candidates to match against the names detected in other texts."""
    bigrams = F.regexp_extract_all(
        text,
        F.lit(
            rf"{_NAME_LOOKAHEAD}(?=({_NAME_WORD_PATTERN}{_NAME_SEPARATOR_PATTERN}{_NAME_WORD_PATTERN}))"
        ),
    )
    han_names = [
        F.regexp_extract_all(
            text, F.lit(f"(?=([{HAN_FAMILY_NAMES}]{_HAN_CHAR_PATTERN}{{{size}}}))")
        )
        for size in (1, 2)
    ]
    return F.array_distinct(
        F.when(
            text.rlike(_UNCASED_LETTER_PATTERN), F.concat(bigrams, *han_names)
        ).otherwise(bigrams)
    )


def extract_name_words(full_name: Column) -> Column:
    """Extract the name words to replace, excluding titles, initials and particles. A Han name is one word."""
    without_title = F.regexp_replace(full_name, f"^(?:(?:{_ANY_TITLE_PATTERN}) )+", "")
    return F.regexp_extract_all(
        without_title,
        F.lit(
            rf"{START}(?:{NAME_PATTERN}|{_UPPERCASE_NAME_PATTERN}|(?!بنت? )[ء-ي]++|{_HAN_CHAR_PATTERN}++)"
        ),
        0,
    )


def build_name_pattern(names: Column) -> Column:
    """Build a regex matching any of ``names`` as written or in upper case. Return null if there are no names."""
    variants = F.sort_array(
        F.array_union(names, F.transform(names, lambda name: F.upper(name))), asc=False
    )
    prefix = F.lit(f"(?:{START}|(?={_HAN_CHAR_PATTERN}))(?:")
    suffix = F.lit(f")(?:{END}|(?<={_HAN_CHAR_PATTERN}))")
    return F.when(
        F.size(names) > 0, F.concat(prefix, F.array_join(variants, "|"), suffix)
    )


def infer_gender(name: Column, full_names: Column) -> Column:
    """Return ``female`` or ``male`` for a given name that is known or follows a gendered title, otherwise null."""

    def has_gendered_title(gender: str) -> Column:
        matches = F.filter(
            full_names,
            lambda full_name: F.contains(
                full_name, F.concat(F.lit(" "), name, F.lit(" "))
            ),
        )
        return F.exists(
            matches,
            lambda full_name: full_name.rlike(f"^(?:{TITLE_PATTERNS[gender]}) "),
        )

    given_name = F.when(
        name.rlike(_HAN_CHAR_PATTERN), F.right(name, F.lit(1))
    ).otherwise(F.initcap(name))
    gender_lookups = [
        F.when(given_name.isin(names), gender)
        for (_, gender), names in GIVEN_NAMES.items()
    ]
    return F.coalesce(
        *gender_lookups,
        *[F.when(has_gendered_title(gender), gender) for gender in ("female", "male")],
    )
