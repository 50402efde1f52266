"""From a log of chat questions to report periods and grounded prompts.

Each question is flagged by warehouse keywords and its date phrase is resolved
to a period relative to the day it was asked, with column expressions only
(``rlike``, ``regexp_extract`` and an ordered ``when`` chain). The ledgers are
then summarised once per distinct period, not once per question.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.operators.periods import many_tasks, period_context

# Warehouse keywords: outbound, order, delivery, inventory, inbound, anomaly, status, check.
WAREHOUSE_KEYWORDS = ["출고", "주문", "배송", "재고", "입고", "이상", "현황", "확인"]

# Date phrases are built from these parts. (?U) lets \s and \d match Unicode white space (such as U+3000) and digits.
_MONTH, _DAY, _SLASHED = r"(\d{1,2})월\s*", r"(\d{1,2})일", r"(\d{1,2})/(\d{1,2})"
_TO = r"\s*(?:(?:부터|에서)\s*[~-]?|[~-])\s*"
RANGE = f"(?U){_MONTH}{_DAY}?{_TO}(?:{_MONTH})?{_DAY}?(?![\\d월])"
SLASHED_RANGE = f"(?U){_SLASHED}{_TO}{_SLASHED}"
MONTH_DAY = f"(?U){_MONTH}{_DAY}"
WHOLE_MONTH = f"(?U){_MONTH}"
FULL_DATE = r"(?U)(\d{4})-(\d{1,2})-(\d{1,2})"
SLASHED_DAY = f"(?U){_SLASHED}"
YEAR = r"(?U)(\d{4})년"
SEVEN_DAYS = r"(?U)(?<!\d)7일"


def flag_warehouse_questions(questions: DataFrame) -> DataFrame:
    """``is_warehouse``: the text contains any warehouse keyword as a plain substring."""
    hit = F.lit(False)
    for k in WAREHOUSE_KEYWORDS:
        hit = hit | F.col("text").contains(k)
    return questions.select("question_id", hit.alias("is_warehouse"))


def _date(year: Column, month: Column, day: Column) -> Column:
    """The date, or NULL where the calendar has no such day."""
    first = F.make_date(F.when(year >= 1, year), F.when(month.between(1, 12), month), F.lit(1))
    date = F.date_add(first, day - 1)
    return F.when(F.month(date) == month, date)


def _form(name: str, phrase: str = "", numbers: tuple[str, ...] = ()) -> Column:
    """How a text names its period, with the phrase and the numbers in it; NULL for a number that is left out."""
    groups = {n: F.regexp_extract("text", phrase, i + 1).try_cast("int") for i, n in enumerate(numbers)}
    none = F.lit(None).cast("int")
    return F.struct(F.lit(name).alias("form"), F.regexp_extract("text", phrase, 0).alias("phrase"), *[groups.get(n, none).alias(n) for n in ("y", "m1", "d1", "m2", "d2")])


def _says(*words: str) -> Column:
    return F.lower("text").rlike("|".join(words))


def question_periods(questions: DataFrame, default_year: int | None = None) -> DataFrame:
    """Resolve each question's date phrase to a period (day, range, week or invalid).

    The first of these that the text holds decides:

    1. 오늘 or today, 어제 or yesterday;
    2. 일주일 or week: the seven days that end on ``asked_on``;
    3. a range of days, ``6월 1일부터 8월 15일까지``, ``6월 1일~15일`` or ``6/1~6/30``;
    4. a day, ``6월 1일``, or a whole month, ``6월``;
    5. a day as ``2024-6-1`` or ``6/1``;
    6. 7일 as a number of days: a week.

    Other questions ask about today. A phrase means the year it names (``2023년``), else ``default_year``, else the
    year in which the question was asked. Days that do not exist give kind ``invalid``; a reversed range stays a
    range and matches nothing.
    """
    text = F.col("text")
    span, day = ("m1", "d1", "m2", "d2"), ("m1", "d1")
    found = (
        F.when(_says("오늘", "today"), _form("today"))
        .when(_says("어제", "yesterday"), _form("yesterday"))
        .when(_says("일주일", "week"), _form("week"))
        .when(text.rlike(RANGE), _form("range", RANGE, span))
        .when(text.rlike(SLASHED_RANGE), _form("slashed range", SLASHED_RANGE, span))
        .when(text.rlike(MONTH_DAY), _form("day", MONTH_DAY, day))
        .when(text.rlike(WHOLE_MONTH), _form("month", WHOLE_MONTH, ("m1",)))
        .when(text.rlike(FULL_DATE), _form("full date", FULL_DATE, ("y", "m1", "d1")))
        .when(text.rlike(SLASHED_DAY), _form("day", SLASHED_DAY, day))
        .when(text.rlike(SEVEN_DAYS), _form("week"))
        .otherwise(_form("today"))
    )
    named = F.regexp_extract("text", YEAR, 1).try_cast("int").alias("named")
    # inline reads every text once. As plain columns, its expressions would be repeated wherever a number is used.
    read = questions.select("question_id", F.col("asked_on").cast("date").alias("asked"), F.inline(F.array(F.struct(named, found.alias("f")))))
    read = read.select("question_id", "asked", "named", "f.*")

    form, asked, m1, d1, m2, d2 = (F.col(c) for c in ("form", "asked", "m1", "d1", "m2", "d2"))
    year = F.when(form == "full date", F.col("y")).otherwise(F.coalesce("named", F.year(asked) if default_year is None else F.lit(default_year)))
    month = _date(year, m1, F.lit(1))
    start = (
        F.when(form == "today", asked).when(form == "yesterday", F.date_sub(asked, 1)).when(form == "week", F.date_sub(asked, 6))
        .when(form == "month", month).otherwise(_date(year, m1, d1))
    )
    end = (
        F.when(form == "week", asked).when(form == "month", F.last_day(month))
        .when(form.isin("range", "slashed range"), _date(year, F.coalesce(m2, m1), d2)).otherwise(start)
    )
    label = (
        F.when(form == "month", F.format_string("%d년 %d월 전체", year, m1))
        .when(form == "slashed range", F.format_string("%d/%d ~ %d/%d", m1, d1, m2, d2))
        .when((form == "range") & m2.isNull(), F.format_string("%d월 %d일부터 %d일까지", m1, d1, d2))
        .when(form == "range", F.format_string("%d월 %d일부터 %d월 %d일까지", m1, d1, m2, d2))
    )
    kind = F.when(form == "week", "week").when(form.isin("month", "range", "slashed range"), "range").otherwise("day")
    # A phrase that names no real day describes an invalid period.
    exists = F.col("start").isNotNull() & F.col("end").isNotNull()
    return read.select("question_id", kind.alias("kind"), start.alias("start"), end.alias("end"), label.alias("label"), "phrase").select(
        "question_id",
        F.when(exists, F.col("kind")).otherwise("invalid").alias("kind"),
        F.when(exists, F.col("start")).alias("start_date"),
        F.when(exists, F.col("end")).alias("end_date"),
        F.when(exists, F.col("label")).otherwise(F.trim("phrase")).alias("description"),
    ).withColumn("period_id", period_key())


def period_key() -> Column:
    """A readable id that is equal exactly when two periods are the same."""
    return F.concat_ws(
        "|",
        F.col("kind"),
        F.coalesce(F.col("start_date").cast("string"), F.lit("")),
        F.coalesce(F.col("end_date").cast("string"), F.lit("")),
        F.coalesce(F.col("description"), F.lit("")),
    )


def build_prompt(text: Column, context: Column) -> Column:
    """The question with its records, and what an answer should cover."""
    return F.concat(
        F.lit("Answer this question about the warehouse in its own language. Use the records below and nothing else.\n\n"),
        text,
        F.lit("\n\nRecords:\n"),
        context,
        F.lit("\n\nSummarise the statistics (통계), analyse the top SKUs (상위 SKU), and point out anomalies (이상) and trends (추세)."),
    )


def answer_questions(
    questions: DataFrame,
    inbound: DataFrame | None,
    inventory: DataFrame | None,
    outbound: DataFrame | None,
    default_year: int | None = None,
) -> DataFrame:
    """Per question: flag, period id, context document and prompt.

    Only flagged questions get periods; their distinct periods are summarised
    once each and joined back by ``period_id``, so a thousand questions about
    "today" on one day cost one summary.
    """
    flags = flag_warehouse_questions(questions)
    q = questions.join(flags, "question_id")
    asked = q.filter(F.col("is_warehouse"))
    periods = question_periods(asked.select("question_id", "text", "asked_on"), default_year).checkpoint(eager=True)
    distinct = periods.select("period_id", "kind", "start_date", "end_date", "description").distinct()
    ctx = period_context(inbound, inventory, outbound, distinct)
    # The documents are far longer than the questions: they meet last, so that no other shuffle carries them.
    # The result is far larger than what is joined, so the number of tasks is fixed: sized by their input, a few would write it.
    of_question = asked.join(periods.select("question_id", "period_id"), "question_id")
    tasks = many_tasks(questions)
    grounded = of_question.repartition(tasks, "period_id").join(ctx.repartition(tasks, "period_id"), "period_id")
    others = q.filter(~F.coalesce("is_warehouse", F.lit(False)))
    return grounded.select("question_id", "is_warehouse", "period_id", "context", build_prompt(F.col("text"), F.col("context")).alias("prompt")).unionByName(
        others.select("question_id", "is_warehouse", *[F.lit(None).cast("string").alias(c) for c in ("period_id", "context")], F.col("text").alias("prompt"))
    )


def grounded_prompts(
    questions: DataFrame,
    inbound: DataFrame | None,
    inventory: DataFrame | None,
    outbound: DataFrame | None,
    default_year: int | None = None,
) -> DataFrame:
    """Flagged questions become prompts grounded in their period's context; others pass through."""
    return answer_questions(questions, inbound, inventory, outbound, default_year).select(
        "question_id", "is_warehouse", "period_id", "prompt"
    )
