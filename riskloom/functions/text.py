"""Unicode-aware trimming, case conversion and tokenization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace is Unicode's White_Space plus U+001C to U+001F, given as a string and as a regex character class.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"

_CASED = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"
_WORD = r"[\p{L}\p{Nd}]+"
_LETTERS = r"\p{L}+"
# Fast path: most names are already normalized, and checking that is much cheaper than case conversion.
_CLEAN_NAME_FAST_PATH_PATTERN = r"^[A-Z][a-z]*+(?:(?:\.? |['-])[A-Z][a-z]*+)*+\.?\z"
# Match a cleaned name and any trailing `Ltd` or `Pvt Ltd`, dots optional. A suffix-only name is never left empty.
_LEGAL_FORM = r" (?:Pvt\.? )?Ltd\.?"
_NAME_AND_SUFFIXES = rf"^(,{_LEGAL_FORM}|.+?)(?:(?: ?,)?{_LEGAL_FORM})*+\z"


def trim_whitespace(column: str) -> Column:
    """Strip leading and trailing whitespace. Spark's `trim` removes only the ASCII space.

    `btrim` scans the whole string, so it is skipped when the first and last bytes are visible ASCII characters.
    """
    last_byte = f"substring(binary({column}), -1)"
    is_trimmed = f"{column} >= '!' AND {column} < '~' AND {last_byte} >= binary('!') AND {last_byte} < binary('~')"
    return F.expr(f"IF({is_trimmed}, {column}, btrim({column}, '{WHITE_SPACE}'))")


def trim_to_null(column: str) -> Column:
    """Trim a column, returning null if the result is empty."""
    return F.nullif(trim_whitespace(column), F.lit(""))


def trim_and_lower(column: str) -> Column:
    """Trim and lowercase a column, giving the normalized form used in lookups and deduplication keys."""
    return F.lower(trim_whitespace(column))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def title_case(text: Column | str) -> Column:
    """Capitalize every run of cased letters: `o'neil-smith` becomes `O'Neil-Smith`.

    `initcap` starts words only after a space, so each run is lent a space and then relieved of it.
    U+0149 is the one letter whose title case begins with an uncased character.
    """
    spaced = F.regexp_replace(text, f"{_CASED}+", " $0")
    return F.regexp_replace(F.initcap(spaced), rf" (?={_CASED}|\x{{2bc}}N)", "")


def clean_company_name(column: str) -> Column:
    """Normalize a name: collapse whitespace, strip trailing commas and apply title case. Return null if empty."""
    single_spaced = F.trim(F.regexp_replace(column, f"{SPACE}+", " "))
    stripped = F.rtrim(F.rtrim(single_spaced, F.lit(",")))
    cleaned = F.when(
        F.col(column).rlike(_CLEAN_NAME_FAST_PATH_PATTERN), F.col(column)
    ).otherwise(title_case(stripped))
    return F.nullif(cleaned, F.lit(""))


def strip_legal_suffix(clean_name: Column | str) -> Column:
    """Strip legal suffixes from a cleaned name: `Orva Pvt Ltd` and `Orva, Ltd.` both become `Orva`."""
    return F.regexp_extract(clean_name, _NAME_AND_SUFFIXES, 1)


def words(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens, preserving order."""
    return F.regexp_extract_all(F.lower(null_to_empty(text)), F.lit(_WORD), 0)


def extract_alpha_words(text: Column | str) -> Column:
    """Split text into lowercase alphabetic tokens, preserving order. Digits are dropped as they convey no topic."""
    return F.regexp_extract_all(F.lower(null_to_empty(text)), F.lit(_LETTERS), 0)
