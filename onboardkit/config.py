"""Business constants of the onboarding metrics.

Every value here is a default; operators take them as parameters.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Raw extract names, as the source system exports them.
ONBOARDING_TABLE = "lk_onboarding"
USERS_TABLE = "dim_users"
TRANSACTIONS_TABLE = "bt_users_transactions"
RAW_TABLES = (ONBOARDING_TABLE, USERS_TABLE, TRANSACTIONS_TABLE)

# Date texts: the date is the first 10 characters in this layout.
DATE_TEXT_FORMAT = "yyyy-MM-dd"
DATE_TEXT_LENGTH = 10

# Date-text columns of the raw extracts.
ONBOARDING_DATE_COLUMNS = ("first_login_dt", "activacion_dt", "setup_dt", "habito_dt")
TRANSACTION_DATE_COLUMN = "transaction_dt"

# Segment codes and their report labels.
SEGMENT_INDIVIDUALS = 1
SEGMENT_SELLERS = 2
SEGMENT_LABELS = {SEGMENT_INDIVIDUALS: "Individuals", SEGMENT_SELLERS: "Sellers"}
VALID_SEGMENTS = (SEGMENT_INDIVIDUALS, SEGMENT_SELLERS)

# Transaction types that are collections (payments a seller receives).
COLLECTION_TYPES = (8, 9)

# Experiment arms and the share of users held out as control.
CONTROL = "control"
TREATMENT = "treatment"
CONTROL_SHARE = 0.05
# Hash assignment: control when the first 8 hex digits of md5(salt:user_id),
# read as an integer, modulo 10000 fall below share * 10000.
ARM_SALT = "ab"
ARM_BUCKETS = 10000

# Habit window: day offsets from first login, both ends inclusive.
HABIT_WINDOW_START = 0
HABIT_WINDOW_END = 30
HABIT_MINIMUM = 5

# Habit pie labels (Spanish, as shown to the business).
HABIT_LABEL_YES = "Con Hábito"
HABIT_LABEL_NO = "Sin Hábito"

# Drill-down outcome choices and the flag each one requires.
OUTCOME_ALL = "Todos"
OUTCOME_FILTERS = {
    "Con Activación": ("activacion", 1),
    "Con Setup": ("setup", 1),
    "Con Hábito": ("habito_calc", 1),
    "Sin Drop": ("drop", 0),
}

# Two-sided 5% critical value and 80% power quantile of the standard normal.
Z_ALPHA_TWO_SIDED_5 = 1.959964
Z_POWER_80 = 0.841621

# Outcome metrics: report name -> metrics-table column.
OUTCOMES = (
    ("activation", "activacion"),
    ("setup", "setup"),
    ("habit", "habito_calc"),
    ("drop", "drop"),
)


@dataclass(frozen=True)
class HabitRule:
    """A habit definition for one segment.

    ``measure`` is ``"active_days"`` (distinct transaction dates) or
    ``"rows"`` (transaction rows, repeats counted).  ``types`` restricts the
    rows that count; ``None`` means every type.
    """

    segment: int
    measure: str
    minimum: int = HABIT_MINIMUM
    types: tuple[int, ...] | None = None


DEFAULT_HABIT_RULES = (
    HabitRule(SEGMENT_INDIVIDUALS, "active_days"),
    HabitRule(SEGMENT_SELLERS, "rows", types=COLLECTION_TYPES),
)


@dataclass(frozen=True)
class MetricsConfig:
    """Parameters of the per-user metrics build."""

    window_start: int = HABIT_WINDOW_START
    window_end: int = HABIT_WINDOW_END
    habit_rules: tuple[HabitRule, ...] = DEFAULT_HABIT_RULES
    control_share: float = CONTROL_SHARE
    arm_salt: str = ARM_SALT
    extra: dict = field(default_factory=dict)
