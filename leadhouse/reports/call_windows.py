"""Parse English and Arabic call-time preferences into hours and weekdays for a dialler.

Unlike the warehouse's categories, this matches whole words, so "same" does not match "am". Each text is split
into statements that include or exclude certain hours on certain days. The call windows are the included periods
(or the whole calling day if there are only exclusions) minus the excluded periods.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadhouse.functions.dates import WEEKDAYS
from leadhouse.functions.text import SPACE_CLASS, normalise_characters
from leadhouse.operators.shaping import complete_rows, union_all
from leadhouse.operators.versions import current_leads
from leadhouse.scratch import materialize

# Default bounds for open-ended preferences.
DAY_START, DAY_END = 8.0, 22.0
# Earlier hours without "am" or "pm" are treated as PM, since a request for a 3am call is implausible.
EARLIEST_MORNING_HOUR = 8
# Ranges use a lower threshold: "7-11" is parsed as AM, while "after 7" is parsed as PM.
EARLIEST_RANGE_START = 7
# Cutoff for overnight exclusions: "not after 1am" excludes the rest of the night, not the following day.
NIGHT_END = 5

# Day-part patterns with start and end hours, most specific first. Arabic is spelled without hamza and vowel marks.
DAY_PARTS = (
    (r"after (?:work|office|hours)|بعد (?:ال)?(?:شغل|عمل|دوام)", 17, 21),
    (r"(?:working|office|business) hours|(?:ساعات|وقت) (?:ال)?(?:عمل|دوام)", 9, 17),
    (r"early mornings?|(?:ال)?صباح (?:ال)?باكر|بدري", 7, 9),
    (r"late mornings?|before noon|قبل (?:ال)?ظهر", 10, 12),
    (r"late afternoons?|(?:ال)?عصرا?", 15, 18),
    (r"after ?noons?|بعد (?:ال)?ظهر", 12, 17),
    (r"noon|midday|lunch(?:time)?|(?:ال)?ظهرا?", 12, 14),
    (r"morni?ngs?|(?:ال)?صبا?حا?", 8, 12),
    (r"eve?nings?|(?:ال)?مساءا?", 17, 21),
    (r"(?:to)?nights?|(?:بال|ال)?ليلا?", 19, 22),
)
ANY_TIME_PATTERN = r"any(?: ?time)?|all (?:day|times?)|whenever|اي وقت|طو(?:ا)?ل اليوم"
IMMEDIATE_PATTERN = r"now|asap|immediately|الان|حالا|دلوقتي"

# Weekday patterns from Sunday to Saturday. The brokerage's weekend is Friday and Saturday.
DAY_NAMES = (
    r"sun(?:days?)?|الاحد",
    r"mon(?:days?)?|الاثنين|الاتنين",
    r"tue(?:s|sdays?)?|الثلاثاء",
    r"wed(?:nesdays?)?|الاربعاء",
    r"thu(?:rs|rsdays?)?|الخميس",
    r"fri(?:days?)?|الجمع[ةه]",
    r"sat(?:urdays?)?|السبت",
)
DAY_GROUPS = (
    (r"week ?ends?|نهاي[ةه] الاسبوع", "friday to saturday"),
    (r"week ?days?|working days|ايام العمل", "sunday to thursday"),
)

_RANGE_SEPARATOR = r"(?:-|to|till?|until|through|الى|حتى|لحد)"
_NEGATION = r"not|never|no|don.?t|can.?t|cannot|avoid|unavailable|busy (?:in|on|at|during|from|between|until)|ليس|لا|مش|بلاش"
_EXCEPT = r"except|other than|apart from|ما ?عدا|الا|باستثناء"
# Phrases that negate the preceding expression, as in "mornings are bad".
_UNSUITABLE = r"(?:is|are) (?:bad|busy|impossible)|(?:no|not) (?:good|ok|okay|possible|suitable)|غير مناسب"
# A number followed by one of these units is a quantity, not a time.
_UNITS = (
    r"(?:bed|bath)(?:room)?s?|rooms?|floors?|millions?|thousands?|k|m|sqm|met(?:er|re)s?|people|times|years|months"
    r"|weeks|days|hours|min(?:ute)?s?|غرف[ةه]?|مليون|الف|متر|سنوات|شهور|ايام|دقائق"
)
# Ordered from most to least specific.
PREFERENCE_KINDS = (
    "range",
    "after",
    "before",
    "at",
    "day_part",
    "any_time",
    "at_once",
    "days_only",
    "refusal",
)


def _whole_word_pattern(pattern: str) -> str:
    return rf"(?<!\p{{L}})و?(?:{pattern})(?!\p{{L}})"


# Three capture groups: hour, minutes and am/pm. Digits inside a longer number or a word do not match.
_TIME_OF_DAY = r"(?<![\d\p{L}:+/])([01]?\d|2[0-4])(?:[:.]([0-5]\d))?(?![\d/]) ?([ap]m)?(?<![\d] )(?!\p{L})"
_RANGE = rf"(?<!\d-){_TIME_OF_DAY}(?: ?{_RANGE_SEPARATOR} ?| and | و ?| (?=\d\d? ?pm)){_TIME_OF_DAY}(?!-\d)"
_AFTER = rf"{_whole_word_pattern('after|from|بعد|من')} (?:الساع[ةه] )?{_TIME_OF_DAY}"
_BEFORE = rf"{_whole_word_pattern('before|until|till|by|قبل|حتى')} (?:الساع[ةه] )?{_TIME_OF_DAY}"
# A single number is a time only if it has minutes or am/pm, follows "at", or is the entire text.
_AT = rf"(?:(?=\d\d?(?::\d\d| ?[ap]m))|{_whole_word_pattern('at|around|الساع[ةه]')} |\A(?=[1-9]\d?\z)){_TIME_OF_DAY}"

_BETWEEN = rf"{_AFTER},? (?:(?:but|and) )?{_BEFORE}"
_EXACT = "|".join(
    [
        _BETWEEN,
        rf"(?:{_whole_word_pattern('from|من')} (?:الساع[ةه] )?)?{_RANGE}",
        _AFTER,
        _BEFORE,
        _AT,
    ]
)
_DAY_PART = _whole_word_pattern("|".join(pattern for pattern, *_ in DAY_PARTS))
_DAY_LIST = rf"<d\d>(?:(?:[ ,/&]|and|n?or|او|on|{_RANGE_SEPARATOR})++<d\d>)*+"
# Tokens in normalized text, where "!" is a prefix negation, "~" a postfix negation and ";" a clause separator.
_TOKEN = "|".join(
    [
        _DAY_LIST,
        _EXACT,
        _DAY_PART,
        _whole_word_pattern(f"{ANY_TIME_PATTERN}|{IMMEDIATE_PATTERN}"),
        "[!~;,]",
    ]
)

# Normalization rules, applied in order: collapse whitespace, strip diacritics and standardize am/pm variants.
_REWRITES = (
    (rf"{SPACE_CLASS}+", " "),
    (r"\p{Mn}+", ""),
    (r"(?<=\d) ?([ap])\. ?m(?!\p{L})\.?", "$1m"),
    (r"(?<=\d) ?(?:in the morning|(?:ال)?صبا?حا?|ص)(?!\p{L})", "am"),
    (
        r"(?<=\d) ?(?:in the (?:afternoon|evening)|at night|مساءا?|عصرا|ظهرا|بالليل|م)(?!\p{L})",
        "pm",
    ),
    (
        r"((?:evening|night|afternoon)s? (?:[a-z]++ )?\d\d?+(?::\d\d)?+(?:-\d\d?+(?::\d\d)?+)?+)(?! ?[ap]m|\d)",
        "$1pm",
    ),
    (_whole_word_pattern("midnight|منتصف الليل"), "12am"),
    (
        rf"(?<!\d)\d++(?: ?(?:{_RANGE_SEPARATOR}|or) ?\d++)? ?(?:{_UNITS})(?!\p{{L}})",
        "",
    ),
    (rf"{_DAY_PART} (?={_EXACT})", ""),
    *((_whole_word_pattern(pattern), days) for pattern, days in DAY_GROUPS),
    (_whole_word_pattern("not? later than"), "before"),
    (_whole_word_pattern("not? earlier than"), "after"),
    (_whole_word_pattern("no (?:problem|preference|matter)|don.?t mind|لا يهم"), ""),
    # Replace reserved marker characters in the input, then encode weekdays as <d0> to <d6>.
    ("[<>|~]", " "),
    (r"[!?،؛]|\.(?!\d)", ";"),
    *(
        (_whole_word_pattern(pattern), f"<d{day_index}>")
        for day_index, pattern in enumerate(DAY_NAMES)
    ),
    (_whole_word_pattern(_UNSUITABLE), "~"),
    # "No calls except in the morning" includes the morning, while "any day but Friday" excludes Friday.
    (
        rf"{_whole_word_pattern(_NEGATION)}(?: (?:calls?|ring|phone|me|تتصل|اتصال))*+ {_whole_word_pattern(_EXCEPT)}",
        "",
    ),
    (
        rf"({_whole_word_pattern(f'(?:any|every) ?day|{ANY_TIME_PATTERN}')}) but(?! (?:prefer|ideally|best|only))",
        "$1 !",
    ),
    (_whole_word_pattern(f"{_NEGATION}|{_EXCEPT}"), "!"),
    (
        rf"{_whole_word_pattern('but|لكن')}(?! before)|{_whole_word_pattern('only|instead|prefer(?:s|ably)?')}",
        ";",
    ),
)


def _normalize_text(column: str) -> Column:
    text = normalise_characters(F.lower(column))
    for pattern, replacement in _REWRITES:
        text = F.regexp_replace(text, pattern, replacement)
    return F.trim(text)


def _extract_time(pattern: str, time_index: int = 0) -> Column:
    """Extract the time at `time_index` in the first match as a struct of unconverted `hour` and `half` (am/pm)."""
    hour, minutes, am_pm = (
        F.regexp_extract("_text", pattern, 3 * time_index + group)
        for group in (1, 2, 3)
    )
    fractional_hour = (
        hour.try_cast("int") + F.coalesce(minutes.try_cast("int"), F.lit(0)) / 60
    )
    am_pm = F.when(hour.startswith("0") & (am_pm == ""), "am").otherwise(am_pm)
    return F.struct(fractional_hour.alias("hour"), am_pm.alias("half"))


def _to_24_hour(time_column: str, assume_pm: Column | None = None) -> Column:
    """Convert a time struct to a 24-hour value. `assume_pm` resolves times that have no am/pm suffix."""
    hour = F.col(f"{time_column}.hour")
    am_pm = F.col(f"{time_column}.half")
    if assume_pm is None:
        assume_pm = hour < EARLIEST_MORNING_HOUR
    return (
        F.when(hour >= 13, hour)
        .when(am_pm == "am", hour % 12)
        .when((am_pm == "pm") | assume_pm, hour % 12 + 12)
        .otherwise(hour)
    )


def _build_time_window(kind: str, start: Column | float, end: Column | float) -> Column:
    """Build a time window struct. An end at or before the start falls on the next day, so 24 is added to it."""
    start = F.lit(start).cast("double")
    end = F.lit(end).cast("double")
    return F.struct(
        F.lit(PREFERENCE_KINDS.index(kind)).alias("kind"),
        start.alias("from_hour"),
        F.when(end > start, end).otherwise(end + 24).alias("to_hour"),
    )


def _parse_time_range() -> Column:
    """Parse a time range, inferring am/pm: "6-9 pm" and "2-4" are entirely PM, while "9-5" and "7-4" start in the AM."""
    start_hour = F.col("_from.hour")
    end_hour = F.col("_to.hour")
    end_am_pm = F.col("_to.half")
    is_same_half_day = (start_hour < end_hour) & (end_hour < 12)
    is_afternoon = (end_am_pm == "pm") | (
        (end_am_pm == "") & (start_hour < EARLIEST_RANGE_START)
    )
    start = _to_24_hour("_from", assume_pm=is_same_half_day & is_afternoon)
    end = _to_24_hour(
        "_to", assume_pm=(end_hour <= start) & (end_hour % 12 + 12 > start)
    )
    return F.when(start.isNotNull(), _build_time_window("range", start, end))


def _parse_hours() -> Column:
    """Parse one time expression. Open ends default to midnight for exclusions, and to calling hours otherwise."""
    text = F.col("_text")
    is_excluded = F.col("refused")
    after = _to_24_hour("_after")
    before = _to_24_hour("_before")
    at = _to_24_hour("_at")
    before = F.when(before == 0, 24).otherwise(before)
    default_start = F.when(is_excluded, 0).otherwise(
        F.greatest(F.least(before - 1, F.lit(DAY_START)), F.lit(0))
    )
    default_end = (
        F.when(~is_excluded, F.greatest(after + 1, F.lit(DAY_END)))
        .when(after < NIGHT_END, DAY_START)
        .otherwise(24)
    )
    return F.coalesce(
        _parse_time_range(),
        F.when(
            after.isNotNull() & before.isNotNull(),
            _build_time_window("range", after, before),
        ),
        F.when(after.isNotNull(), _build_time_window("after", after, default_end)),
        F.when(before.isNotNull(), _build_time_window("before", default_start, before)),
        F.when(at.isNotNull(), _build_time_window("at", at, at + 1)),
        *[
            F.when(
                text.rlike(_whole_word_pattern(pattern)),
                _build_time_window("day_part", *hours),
            )
            for pattern, *hours in DAY_PARTS
        ],
        F.when(
            text.rlike(_whole_word_pattern(ANY_TIME_PATTERN)),
            _build_time_window("any_time", DAY_START, DAY_END),
        ),
        F.when(
            text.rlike(_whole_word_pattern(IMMEDIATE_PATTERN)) & ~is_excluded,
            _build_time_window("at_once", DAY_START, DAY_END),
        ),
    )


def _parse_weekdays(text: Column) -> Column:
    """Return the indices of the weekdays in the text, expanding any day ranges."""

    def expand_range(day_range: Column) -> Column:
        first, last = (
            F.substring(day_range, position, 1).cast("int") for position in (3, -2)
        )
        return F.transform(
            F.sequence(first, first + F.pmod(last - first, F.lit(7))),
            lambda day: day % 7,
        )

    day_ranges = F.regexp_extract_all(
        text, F.lit(rf"<d\d>(?: ?{_RANGE_SEPARATOR} ?<d\d>)?"), F.lit(0)
    )
    return F.flatten(F.transform(day_ranges, expand_range))


def _parse_statements(preferences: DataFrame) -> DataFrame:
    """Split each preference into one row per statement, with its `days`, `hours` expressions and `refused` flag.

    Days can precede their hours, as in "mon 9-11 thu 4-6", or follow them, as in "9-11 mon or 4-6 thu".
    """
    tokenized_text = F.array_join(
        F.regexp_extract_all(_normalize_text("text"), F.lit(_TOKEN), F.lit(0)), "|"
    )
    clauses = preferences.select(
        "wish",
        F.explode(F.split(tokenized_text, "[;,](?![^|<]*<d)|(?=!)|(?<=~)")).alias(
            "clause"
        ),
    )
    body = F.btrim("clause", F.lit("|!~"))
    parts = F.when(body.startswith("<"), F.split(body, r"\|(?=<)")).otherwise(
        F.split(body, r"(?<=>)\|")
    )
    statements = clauses.select(
        "wish",
        F.col("clause").rlike("[!~]").alias("refused"),
        F.explode(parts).alias("part"),
    )
    time_tokens = F.filter(F.split("part", r"\|"), lambda token: ~token.startswith("<"))
    exact_tokens = F.filter(
        time_tokens,
        lambda token: ~token.rlike(
            _whole_word_pattern(f"{ANY_TIME_PATTERN}|{IMMEDIATE_PATTERN}")
        ),
    )
    return statements.where("part != ''").select(
        "wish",
        "refused",
        _parse_weekdays(F.col("part")).alias("days"),
        F.when(F.size(exact_tokens) > 0, exact_tokens)
        .otherwise(time_tokens)
        .alias("hours"),
        (F.size(exact_tokens) > 0).alias("is_exact"),
    )


def _expand_to_periods(statements: DataFrame) -> DataFrame:
    """Explode statements into periods with `wish`, `refused`, `kind`, `from_hour`, `to_hour` and `day`.

    Included days without hours are combined with included hours without days, as in "weekdays, 9-5".
    """
    context = statements.groupBy("wish").agg(
        F.expr(
            "flatten(collect_set(if(refused OR is_exact, NULL, days))) AS loose_days"
        ),
        F.expr(
            "bool_or(NOT refused AND is_exact AND size(days) = 0) AS has_loose_hours"
        ),
        F.expr("bool_or(NOT refused AND is_exact) AS has_exact_hours"),
        F.bool_and("refused").alias("only_refuses"),
    )
    all_days = F.lit(list(range(7)))
    days = (
        F.when(F.size("days") > 0, F.col("days"))
        .when(~F.col("refused") & (F.size("loose_days") > 0), F.col("loose_days"))
        .otherwise(all_days)
    )
    time_columns = {
        "_from": _extract_time(_RANGE),
        "_to": _extract_time(_RANGE, 1),
        "_after": _extract_time(_AFTER),
        "_before": _extract_time(_BEFORE),
        "_at": _extract_time(_AT),
    }
    hours = (
        F.when(F.col("_text").isNotNull(), _parse_hours())
        .when(F.col("refused"), _build_time_window("days_only", 0, 24))
        .otherwise(_build_time_window("days_only", DAY_START, DAY_END))
    )
    explicit_periods = (
        statements.join(context, "wish")
        .where(
            "refused OR is_exact OR NOT if(size(days) > 0, has_loose_hours, has_exact_hours)"
        )
        .select(
            "wish",
            "refused",
            days.alias("days"),
            F.explode_outer("hours").alias("_text"),
        )
        .withColumns(time_columns)
        .select("wish", "refused", "days", hours.alias("hours"))
    )
    default_periods = context.where("only_refuses").select(
        "wish",
        F.lit(False),
        all_days,
        _build_time_window("refusal", DAY_START, DAY_END),
    )
    periods = materialize(explicit_periods.union(default_periods)).where(
        "hours IS NOT NULL"
    )
    return periods.select("wish", "refused", "hours.*", F.explode("days").alias("day"))


def _compute_available_hours(periods: DataFrame) -> DataFrame:
    """Merge each day's included periods and subtract its excluded ones, using a sweep line over their boundaries."""
    same_day = periods.withColumn("to_hour", F.least("to_hour", F.lit(24.0)))
    next_day = periods.where("to_hour > 24").withColumns(
        {
            "day": (F.col("day") + 1) % 7,
            "from_hour": F.lit(0.0),
            "to_hour": F.col("to_hour") - 24,
        }
    )
    sweep_window = Window.partitionBy("wish", "day").orderBy("minute")
    is_open = (F.sum("wanted").over(sweep_window) > 0) & (
        F.sum("refused").over(sweep_window) == 0
    )
    return (
        union_all([same_day, next_day])
        .selectExpr(
            "wish",
            "day",
            "refused",
            "stack(2, from_hour, 1, to_hour, -1) AS (hour, step)",
        )
        .groupBy("wish", "day", F.round(F.col("hour") * 60).alias("minute"))
        .agg(
            F.expr("sum(if(refused, 0, step)) AS wanted"),
            F.expr("sum(if(refused, step, 0)) AS refused"),
        )
        .withColumn("is_open", is_open)
        .withColumn("was_open", F.lag("is_open", default=False).over(sweep_window))
        .where("is_open != was_open")
        .withColumns(
            {
                "from_hour": F.col("minute") / 60,
                "to_hour": F.lead("minute").over(sweep_window) / 60,
            }
        )
        .where("is_open")
    )


def call_windows(df: DataFrame, column: str) -> DataFrame:
    """Parse each distinct text into one row per window, with `wish_kind`, `from_hour`, `to_hour` and `weekdays`.

    Hours are fractional, from 0 to 24, with an exclusive end. `weekdays` is a list such as "fri,sat". A window
    that crosses midnight is split, with the second part on the following days. `wish_kind` is the most specific
    of the `PREFERENCE_KINDS` among the included periods. A text with no window yields one row of nulls, with the
    kind "never" if its exclusions leave no time available, or "unparsed" if no day or time is recognized.
    """
    texts = complete_rows(df.select(F.col(column).alias("text"))).distinct()
    preferences = materialize(texts.withColumn("wish", F.md5("text")))
    periods = _expand_to_periods(materialize(_parse_statements(preferences)))
    most_specific_kind = F.get(F.lit(list(PREFERENCE_KINDS)), F.min("kind"))
    kinds = (
        periods.where("NOT refused")
        .groupBy("wish")
        .agg(most_specific_kind.alias("kind"))
    )
    day_labels = F.lit([name[:3] for name in WEEKDAYS])
    weekdays = F.array_join(
        F.transform(
            F.sort_array(F.collect_set("day")), lambda day: F.get(day_labels, day)
        ),
        ",",
    )
    windows = (
        _compute_available_hours(periods)
        .groupBy("wish", "from_hour", "to_hour")
        .agg(weekdays.alias("weekdays"))
    )
    kind_expr = "CASE WHEN kind IS NULL THEN 'unparsed' WHEN weekdays IS NULL THEN 'never' ELSE kind END AS wish_kind"
    parsed = preferences.join(kinds, "wish", "left").join(windows, "wish", "left")
    return parsed.selectExpr(
        f"text AS {column}", kind_expr, "from_hour", "to_hour", "weekdays"
    )


def lead_call_windows(leads: DataFrame) -> DataFrame:
    """Return `call_windows` for each current lead with a call-time preference, parsing each distinct text once."""
    preferences = materialize(complete_rows(current_leads(leads, "best_time_to_call")))
    windows = materialize(call_windows(preferences, "best_time_to_call"))
    return preferences.join(windows, "best_time_to_call").select(
        "lead_id", *windows.columns
    )
