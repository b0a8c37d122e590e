"""Parsing and normalization of manually entered text."""

from tallyworks.functions.expressions import literal

# Replacements applied, in order, to a lowercased product tier.
TIER_REPLACEMENTS = ((" - ", "-"), (" -", ""), ("tier", ""), ("-", " "))

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_iso_date(text: str) -> str:
    """Parse a strict yyyy-MM-dd date, returning null instead of raising on invalid input."""
    return (
        f"IF({text} RLIKE {literal(_ISO_DATE_PATTERN)}, try_cast({text} AS DATE), NULL)"
    )


def format_code_label(code: str, description: str) -> str:
    """Format a label as `code - description`, treating nulls as empty strings."""
    return f"concat_ws('', {code}, ' - ', {description})"


def capitalize_words(text: str) -> str:
    """Uppercase the first character of each space-separated word, leaving the rest unchanged."""
    return f"array_join(transform(split({text}, ' '), word -> upper(left(word, 1)) || substr(word, 2)), ' ')"


def extract_product_name(tier: str) -> str:
    """The product named in a hand-typed tier: 'Amber Tier - 12' and 'AMBER-Tier-6' both give 'Amber'."""
    name = f"trim(regexp_substr(lower({tier}), '[^0-9]+'))"
    for old, new in TIER_REPLACEMENTS:
        name = f"replace({name}, {literal(old)}, {literal(new)})"
    return capitalize_words(f"rtrim({name})")
