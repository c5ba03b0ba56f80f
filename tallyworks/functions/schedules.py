"""Compute the maximum interval between runs of a cron schedule."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.functions.columns import ColumnOrName, let

# Cron expressions for the schedule presets. In cron syntax, presets have a leading "@".
CRON_PRESETS = {
    "hourly": "0 * * * *",
    "daily": "0 0 * * *",
    "weekly": "0 0 * * 0",
    "monthly": "0 0 1 * *",
    "yearly": "0 0 1 1 *",
}
# Inclusive ranges for minute, hour, day of month, month and day of week. Sunday is 0 or 7.
FIELD_RANGES = ((0, 59), (0, 23), (1, 31), (1, 12), (0, 7))
# Names accepted in the month and day-of-week fields, numbered from the field's minimum value.
FIELD_NAMES = {
    3: (
        "jan",
        "feb",
        "mar",
        "apr",
        "may",
        "jun",
        "jul",
        "aug",
        "sep",
        "oct",
        "nov",
        "dec",
    ),
    4: ("sun", "mon", "tue", "wed", "thu", "fri", "sat"),
}
# Weekdays and leap years repeat every 28 years; the extra years cover gaps that span two cycles.
_CALENDAR_DAYS = 33 * 365
_CRON_TERM_PATTERN = r"\A(?:\*|([0-9]{1,4})(?:-([0-9]{1,4}))?)(?:/([0-9]{1,4}))?\z"
_MINUTES_PER_DAY = 24 * 60


def max_hours_between_runs(schedule: ColumnOrName) -> Column:
    """Return the longest gap between runs of a preset or cron expression, in hours rounded up.

    Ignores case and extra spaces. Returns null if the schedule is invalid or never matches a date.
    This scans a calendar for each row, so apply it to distinct schedules.
    """
    normalized = F.lower(F.trim(schedule))
    preset_cases = [
        F.when(normalized.isin(preset, f"@{preset}"), cron)
        for preset, cron in CRON_PRESETS.items()
    ]
    fields = F.split(F.coalesce(*preset_cases, normalized), " +")
    ranges = F.array(*[F.array(F.lit(low), F.lit(high)) for low, high in FIELD_RANGES])

    def compute_max_gap(values: Column) -> Column:
        minutes, hours = values[0], values[1]
        run_times = F.flatten(
            F.transform(hours, lambda h: F.transform(minutes, lambda m: 60 * h + m))
        )
        daily_span = F.array_max(run_times) - F.array_min(run_times)
        interday_gap = (
            _max_gap(_scheduled_days(fields, values)) * _MINUTES_PER_DAY - daily_span
        )
        return F.when(
            interday_gap.isNotNull(),
            F.ceil(F.greatest(interday_gap, _max_gap(run_times)) / 60),
        )

    def compute_if_valid(values: Column) -> Column:
        return F.when(
            F.forall(values, F.isnotnull), compute_max_gap(values).cast("int")
        )

    parsed_fields = F.zip_with(
        F.transform(fields, _replace_names_with_numbers), ranges, _parse_cron_field
    )
    return F.when(F.size(fields) == 5, let(parsed_fields, compute_if_valid))


def _replace_names_with_numbers(field: Column, position: Column) -> Column:
    """Replace month or weekday names with numbers in the cron field at ``position``."""
    cases = []
    for field_index, names in FIELD_NAMES.items():
        numeric_field = field
        for number, name in enumerate(names, FIELD_RANGES[field_index][0]):
            numeric_field = F.regexp_replace(
                numeric_field, rf"(?<!/)\b{name}\b", str(number)
            )
        cases.append(F.when(position == field_index, numeric_field))
    return F.coalesce(*cases, field)


def _parse_cron_field(field: Column, allowed: Column) -> Column:
    """Expand a cron field's numbers, ranges and steps into a sorted array; null if malformed."""

    def expand_term(term: Column) -> Column:
        first, last, step = (
            F.regexp_extract(term, _CRON_TERM_PATTERN, group).try_cast("int")
            for group in (1, 2, 3)
        )
        low = F.coalesce(first, allowed[0])
        high = F.coalesce(last, F.when(step.isNull(), first), allowed[1])
        step = F.coalesce(step, F.lit(1))
        in_range = low.between(allowed[0], high) & (high <= allowed[1])
        return F.when(
            term.rlike(_CRON_TERM_PATTERN) & in_range & (step > 0),
            F.sequence(low, high, step),
        )

    return F.sort_array(
        F.array_distinct(F.flatten(F.transform(F.split(field, ","), expand_term)))
    )


def _scheduled_days(fields: Column, values: Column) -> Column:
    """Return the scheduled dates as days since the Unix epoch.

    As in cron, if both day of month and day of week are restricted, either one may match.
    """
    match_either = ~fields[2].startswith("*") & ~fields[4].startswith("*")

    def is_scheduled(epoch_day: Column) -> Column:
        date = F.date_from_unix_date(epoch_day)
        dom_matches = F.array_contains(values[2], F.dayofmonth(date))
        dow_matches = F.exists(
            values[4], lambda weekday: weekday % 7 == F.dayofweek(date) - 1
        )
        day_matches = F.when(match_either, dom_matches | dow_matches).otherwise(
            dom_matches & dow_matches
        )
        return day_matches & F.array_contains(values[3], F.month(date))

    horizon_days = F.when((fields[2] == "*") & (fields[3] == "*"), 14).otherwise(
        _CALENDAR_DAYS
    )
    return F.filter(F.sequence(F.lit(0), horizon_days), is_scheduled)


def _max_gap(sorted_values: Column) -> Column:
    def compute_max_diff(values: Column) -> Column:
        return F.array_max(
            F.transform(values, lambda value, i: value - F.get(values, i - 1))
        )

    return let(sorted_values, compute_max_diff)
