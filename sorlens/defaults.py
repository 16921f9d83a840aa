"""Constants of the statement-of-reasons data model, used as default arguments."""

from __future__ import annotations

import datetime as dt

# The nine working columns kept from the raw dumps, in their fixed order.
WORKING_COLUMNS = (
    "uuid",
    "category",
    "content_type",
    "automated_detection",
    "automated_decision",
    "territorial_scope",
    "application_date",
    "platform_name",
    "decision_visibility",
)

# The working table: the nine columns plus the derived schema version tag.
WORKING_TABLE_COLUMNS = WORKING_COLUMNS + ("api_version",)

# Prefix that every stored category label carries in the public schema.
LABEL_PREFIX = "STATEMENT_CATEGORY_"

# Category labels excluded from the analysis cohort as "boundary bleed" across
# the taxonomy change, written without the label prefix.
BOUNDARY_BLEED_LABELS = (
    "OTHER_VIOLATION_TC",
    "CYBER_VIOLENCE",
    "UNSAFE_AND_PROHIBITED_PRODUCTS",
)

# The automated_decision value that marks a fully automated decision.
FULLY_AUTOMATED = "AUTOMATED_DECISION_FULLY"

# The catch-all visibility code used as the reporting-granularity proxy.
VISIBILITY_OTHER = "DECISION_VISIBILITY_OTHER"

# Territory of interest, matched as a case-sensitive substring of the scope text.
TERRITORY = "DE"

# Calendar window of the study, both bounds inclusive.
WINDOW_START = dt.date(2025, 1, 1)
WINDOW_END = dt.date(2025, 12, 31)

# First day of the second schema version; earlier decisions are "v1".
VERSION_CUTOFF = dt.date(2025, 7, 1)

# Months compared around the election: the base month and the event month.
BASE_MONTH = "2025-01"
TARGET_MONTH = "2025-02"

# The election, and the category label of decisions that concern elections.
ELECTION_DAY = dt.date(2025, 2, 23)
CIVIC_DISCOURSE = "STATEMENT_CATEGORY_NEGATIVE_EFFECTS_ON_CIVIC_DISCOURSE_OR_ELECTIONS"

# Decisions are normalized per this many monthly active recipients.
PER_RECIPIENTS = 1_000_000

# A trailing " (formerly <old name>)" marks a second spelling of a platform.
ALIAS_SUFFIX_PATTERN = r" \(formerly .*\)$"

# Archive members read as CSV; any other member is stray and skipped.
CSV_MEMBER_SUFFIXES = (".csv.zip", ".csv")

# Fixed seed of the repeatable archive sample.
SAMPLE_SEED = 42
