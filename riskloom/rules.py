"""Business rules: accepted spellings and formats, the scoring formula, and list and feed defaults."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame

# Canonical categories and their accepted aliases.
CATEGORY_SPELLINGS = {
    "cybersecurity": ("cyber", "cyber security", "cyber-security", "cyber_security"),
    "legal_regulatory": ("legal", "regulatory", "legal regulatory", "legal-regulatory"),
    "financial": ("finance", "financial distress", "financial_distress"),
    "supply_chain": ("supplychain", "supply chain", "supply-chain"),
    "leadership": ("management", "leadership change", "leadership_change"),
    "fraud_reputation": ("fraud", "reputation", "fraud reputation"),
}

# Canonical countries and their accepted aliases.
COUNTRY_SPELLINGS = {
    "United States": ("us", "usa", "u.s.a."),
    "United Kingdom": ("uk",),
    "United Arab Emirates": ("uae",),
    "Australia": ("aus",),
    "China": (),
    "France": (),
    "Germany": (),
    "India": (),
    "Italy": (),
    "Japan": (),
    "Netherlands": (),
    "Singapore": (),
    "Spain": (),
}

# Accepted publication timestamp formats. `riskloom.functions.dates` defines the placeholders.
ISO_TIMESTAMP_FORMAT = "{year}-{month}-{day}T{hour}:{minute}:{second}Z"
DATE_FORMATS = (
    ISO_TIMESTAMP_FORMAT,
    "{year}-{month}-{day} {hour}:{minute}:{second}",
    "{year}/{month}/{day} {hour}:{minute}",
    "{day}-{month}-{year}",
    "{month_name} {day}, {year}",
    "{day} {month_abbreviation} {year}",
)
# Date-only format, such as 2026-07-03. Not accepted by default.
ISO_DATE_FORMAT = "{year}-{padded_month}-{padded_day}"

# Valid severity range, the minimum for a severe event, and the threshold below which a valid event is low-confidence.
MIN_SEVERITY = 1
MAX_SEVERITY = 5
SEVERE_THRESHOLD = 4
LOW_CONFIDENCE_THRESHOLD = 0.25

# Event score = severity x POINTS_PER_SEVERITY x confidence x recency weight, capped at MAX_SCORE.
POINTS_PER_SEVERITY = 20
MAX_SCORE = 100
FRESH_DAYS, FRESH_WEIGHT = 7, 1.0
RECENT_DAYS, RECENT_WEIGHT = 30, 0.8
STALE_WEIGHT = 0.6
UNDATED_AGE_DAYS = 999

# Company score = mean of its TOP_EVENTS highest event scores. Risk level thresholds are inclusive lower bounds.
TOP_EVENTS = 5
TOP_CATEGORIES = 3
RISK_LEVELS = ("LOW", "MEDIUM", "HIGH")
MEDIUM_RISK_THRESHOLD = 40
HIGH_RISK_THRESHOLD = 70

# Defaults for lists, pagination and feed requests.
DEFAULT_LIMIT = 10
DEFAULT_PAGE_SIZE = 50
MAX_PAGE_SIZE = 100
MAX_PAGE_ATTEMPTS = 3
PAGE_TIMEOUT_SECONDS = 5.0

MAX_INLINE_ALIASES = 500

Aliases = Mapping[str, str] | DataFrame
"""Lowercase aliases and their canonical values, as a mapping or a two-column lookup table."""


def today_utc() -> date:
    """Return the current UTC date, the default as-of date. Event times are UTC, so the local time zone is ignored."""
    return datetime.now(timezone.utc).date()


def _build_alias_map(spellings: Mapping[str, tuple[str, ...]]) -> dict[str, str]:
    return {
        alias: name
        for name, aliases in spellings.items()
        for alias in (name.lower(), *aliases)
    }


def load_aliases(table: DataFrame) -> Aliases:
    """Collect a small alias table into a dict to inline in the query plan. Return a larger one as is, to be joined."""
    rows = table.head(MAX_INLINE_ALIASES + 1)
    return dict(rows) if len(rows) <= MAX_INLINE_ALIASES else table


@dataclass(frozen=True)
class CleaningRules:
    """Validation settings that vary by deployment."""

    category_aliases: Aliases = field(
        default_factory=lambda: _build_alias_map(CATEGORY_SPELLINGS)
    )
    country_aliases: Aliases = field(
        default_factory=lambda: _build_alias_map(COUNTRY_SPELLINGS)
    )
    date_formats: tuple[str, ...] = DATE_FORMATS

    @classmethod
    def from_tables(
        cls, category_aliases: DataFrame, country_aliases: DataFrame
    ) -> CleaningRules:
        """Create the default rules with aliases loaded from the category and country lookup tables."""
        return cls(load_aliases(category_aliases), load_aliases(country_aliases))

    def also_accepting(self, date_format: str) -> CleaningRules:
        """Return a copy of the rules that also accepts `date_format`."""
        return replace(self, date_formats=(*self.date_formats, date_format))


DEFAULT_RULES = CleaningRules()
