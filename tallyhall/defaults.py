"""Default filter thresholds for the rental agency's reports."""

MIN_INCOME = 100_000
MAX_INCOME = 600_000
MIN_AVG_SALARY = 850_000
