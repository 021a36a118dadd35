"""Shift intake: validating submissions, resolving workers and admitting shifts.

The rule is one shift per worker per day. A request is checked in this
order, and the first failure decides it: the worker must resolve, the date
must exist, the worker-day must be free, both times must be valid and the
end must come after the start.

Admission is set-based rather than one request at a time. For a worker-day
already in the ledger every request conflicts. Otherwise the request with the
lowest order key among those whose times are valid wins; requests before it
keep their own time error and every later one conflicts. Rejected requests
never take the day. This gives the same decisions as deciding the requests
one by one in order, while the work is a grouped aggregate and a join, both
partitioned by worker-day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from crewbook.functions.clock import clock_minutes, span_hours
from crewbook.functions.dates import day_month_date, day_month_shape_ok
from crewbook.functions.numbers import INTEGER_PATTERN
from crewbook.functions.text import lower_key, title_case, unicode_trim
from crewbook.operators.costing import unique_rows, unique_shifts, unique_workers

UNKNOWN_WORKER = "UNKNOWN_WORKER"
INVALID_DATE = "INVALID_DATE"
CONFLICT = "CONFLICT"
INVALID_TIME = "INVALID_TIME"
NON_POSITIVE_DURATION = "NON_POSITIVE_DURATION"
ACCEPTED = "ACCEPTED"
OUTCOMES = [UNKNOWN_WORKER, INVALID_DATE, CONFLICT, INVALID_TIME, NON_POSITIVE_DURATION, ACCEPTED]

VALID = "VALID"
BAD_FORMAT = "BAD_FORMAT"
BAD_DATE = "BAD_DATE"
LOGGED = "LOGGED"

DEFAULT_YEAR = 2026


def unique_requests(requests: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Submissions with re-delivered copies (same ``seq``) counted once."""
    return unique_rows(requests, ["seq"], columns)


def with_time_columns(df: DataFrame, start: str = "start_time", end: str = "end_time") -> DataFrame:
    """``df`` plus ``minutes`` (end - start when both times are valid) and ``time_status``.

    The clock texts are parsed once, in their own projection; the status is
    derived from the parsed minutes, so no row parses a time twice.
    """
    parsed = (df.withColumn("_start_min", clock_minutes(F.col(start)))
              .withColumn("_end_min", clock_minutes(F.col(end))))
    minutes = F.col("_end_min") - F.col("_start_min")
    with_minutes = parsed.withColumn("minutes", minutes.cast("int")).drop("_start_min", "_end_min")
    status = (F.when(F.col("minutes").isNull(), F.lit(INVALID_TIME))
              .when(F.col("minutes") <= 0, F.lit(NON_POSITIVE_DURATION))
              .otherwise(F.lit(VALID)))
    return with_minutes.withColumn("time_status", status)


def shift_durations(requests: DataFrame) -> DataFrame:
    """Minutes and hours between the typed start and end times of each submission.

    ``time_status`` is INVALID_TIME when either time is not a valid ``H:M``
    clock time, NON_POSITIVE_DURATION when the end is not after the start
    (no shift crosses midnight), else VALID; hours are rounded to 2 places.
    """
    t = with_time_columns(unique_requests(requests, ["seq", "start_time", "end_time"]))
    return t.select("seq", "start_time", "end_time", "minutes",
                    F.when(F.col("time_status") == VALID, span_hours(F.col("minutes"))).alias("hours"),
                    "time_status")


def with_date_columns(df: DataFrame, year: int, text: str = "date_text") -> DataFrame:
    """``df`` plus ``shift_date`` (the ``DD-MM`` text in ``year``) and ``date_status``."""
    parsed = df.withColumn("shift_date", day_month_date(F.col(text), year))
    status = (F.when(~day_month_shape_ok(F.col(text)), F.lit(BAD_FORMAT))
              .when(F.col("shift_date").isNull(), F.lit(BAD_DATE))
              .otherwise(F.lit(VALID)))
    return parsed.withColumn("date_status", status)


def shift_dates(requests: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """The date each ``DD-MM`` text names in ``year``, with VALID, BAD_FORMAT or BAD_DATE."""
    return with_date_columns(unique_requests(requests, ["seq", "date_text"]), year)


def worker_lookup(staff: DataFrame, match: str = "id_or_name") -> DataFrame:
    """One lookup table for worker references.

    ``id_or_name``: ids, and lower-cased names mapped to the namesake with
    the smallest ``pos``. ``exact_name``: names exactly as stored, mapped to
    the namesake with the largest ``pos`` (a pick list keyed by name keeps
    the last entry), and no ids.
    """
    workers = unique_workers(staff, ["worker_id", "name", "pos"])
    if match == "exact_name":
        return (workers.groupBy(F.col("name").alias("_key"))
                .agg(F.max(F.struct("pos", "worker_id", "name")).alias("w"))
                .select(F.lit("name").alias("_kind"), "_key", F.col("w.worker_id").alias("worker_id"),
                        F.col("w.name").alias("worker_name")))
    if match != "id_or_name":
        raise ValueError(f"match must be 'id_or_name' or 'exact_name', not {match!r}")
    by_id = workers.select(F.lit("id").alias("_kind"), F.col("worker_id").cast("string").alias("_key"),
                           "worker_id", F.col("name").alias("worker_name"))
    by_name = (workers.groupBy(lower_key(F.col("name")).alias("_key"))
               .agg(F.min(F.struct("pos", "worker_id", "name")).alias("w"))
               .select(F.lit("name").alias("_kind"), "_key", F.col("w.worker_id").alias("worker_id"),
                       F.col("w.name").alias("worker_name")))
    return by_id.unionByName(by_name)


def attach_workers(requests: DataFrame, staff: DataFrame, ref_col: str = "worker_ref",
                   match: str = "id_or_name") -> DataFrame:
    """``requests`` plus ``worker_id``, ``worker_name`` and ``matched_by``.

    A reference that is a sign and digits after trimming is an id and is
    never tried as a name; anything else matches a name ignoring case,
    untrimmed. One join against one lookup table serves both kinds. A null
    or empty reference gets a key spread by ``seq`` that matches nothing, so
    such rows never gather in one partition of the join.
    """
    ref = F.col(ref_col)
    blank = ref.isNull() | (ref == "")
    no_key = F.col("seq").cast("string")
    if match == "exact_name":
        r = (requests.withColumn("_kind", F.when(blank, F.lit("none")).otherwise(F.lit("name")))
             .withColumn("_key", F.when(blank, no_key).otherwise(ref)))
        joined = r.join(worker_lookup(staff, match), ["_kind", "_key"], "left")
        return (joined.withColumn("matched_by", F.when(F.col("worker_id").isNotNull(), F.col("_kind")))
                .drop("_kind", "_key"))
    r = requests.withColumn("_trimmed", unicode_trim(ref))
    r = r.withColumn("_is_id", F.col("_trimmed").rlike(INTEGER_PATTERN))
    r = r.withColumn("_key", F.when(F.col("_is_id"), F.col("_trimmed").try_cast("bigint").cast("string"))
                     .otherwise(lower_key(ref)))
    # Blank references and ids too long for a worker id resolve to nobody.
    unusable = blank | F.col("_key").isNull()
    kind = (F.when(unusable, F.lit("none"))
            .when(F.col("_is_id"), F.lit("id")).otherwise(F.lit("name")))
    r = (r.withColumn("_kind", kind).withColumn("_key", F.when(unusable, no_key).otherwise(F.col("_key")))
         .drop("_trimmed", "_is_id"))
    joined = r.join(worker_lookup(staff), ["_kind", "_key"], "left")
    return (joined.withColumn("matched_by", F.when(F.col("worker_id").isNotNull(), F.col("_kind")))
            .drop("_kind", "_key"))


def resolve_workers(requests: DataFrame, staff: DataFrame, match: str = "id_or_name") -> DataFrame:
    """Each submission's worker reference matched to one staff member, by id or by name."""
    return (attach_workers(unique_requests(requests, ["seq", "worker_ref"]), staff, match=match)
            .select("seq", "worker_ref", "worker_id", "worker_name", "matched_by"))


def ledger_days(shifts: DataFrame) -> DataFrame:
    """Per booked worker-day of the ledger: the project of its earliest row. Re-delivered copies do not change it.

    Rows are dealt out by worker-day first, as hardly any share one: looking for the earliest while a file is read
    would sort the whole part of the file in memory.
    """
    return (shifts.select("worker_id", "shift_date", "seq", "project").repartition("worker_id", "shift_date")
            .groupBy("worker_id", "shift_date")
            .agg(F.min(F.struct("seq", "project")).alias("_first"))
            .select("worker_id", "shift_date", F.col("_first.project").alias("booked_project")))


def prepared_requests(requests: DataFrame, staff: DataFrame, year: int = DEFAULT_YEAR,
                      match: str = "id_or_name") -> DataFrame:
    """Submissions with worker, date and time checks applied; one row per ``seq``."""
    return prepare(unique_requests(requests), staff, year, match)


def prepare(requests: DataFrame, staff: DataFrame, year: int = DEFAULT_YEAR,
            match: str = "id_or_name") -> DataFrame:
    """Worker, date and time checks for submissions that are already distinct by ``seq``."""
    return with_time_columns(with_date_columns(attach_workers(requests, staff, match=match), year))


def rota_conflicts(requests: DataFrame, shifts: DataFrame, staff: DataFrame,
                   year: int = DEFAULT_YEAR) -> DataFrame:
    """For each resolved request: is the worker-day already booked, and on which project first."""
    r = (prepared_requests(requests, staff, year)
         .where(F.col("worker_id").isNotNull() & F.col("shift_date").isNotNull())
         .select("seq", "worker_id", "shift_date"))
    return (r.join(ledger_days(shifts).withColumn("_taken", F.lit(True)), ["worker_id", "shift_date"], "left")
            .select("seq", "worker_id", "shift_date",
                    F.col("_taken").isNotNull().alias("booked"), "booked_project"))


def decide_requests(prepared: DataFrame, shifts: DataFrame,
                    order: Column | None = None, case: str = "title") -> DataFrame:
    """Decisions for prepared requests against the ledger ``shifts``.

    ``order`` is the decision order (``seq`` unless given), for example the
    submission day then ``seq`` for daily batches. Returns every prepared
    column plus ``outcome``, ``hours``, ``conflict_project`` and ``project_title``.
    """
    return decide_against(prepared, ledger_days(shifts), order, case)


def stored_project(col: Column, case: str = "title") -> Column:
    """The project text an accepted shift is stored with: ``title`` or ``lower`` case, or ``as_given``; untrimmed."""
    if case == "as_given":
        return col
    if case == "title":
        return title_case(col)
    if case == "lower":
        return lower_key(col)
    raise ValueError(f"case must be 'title', 'lower' or 'as_given', not {case!r}")


def decide_against(prepared: DataFrame, taken: DataFrame, order: Column | None = None,
                   case: str = "title") -> DataFrame:
    """Decisions for prepared requests, given the worker-days already taken.

    ``taken`` holds one row per taken worker-day with the project that holds
    it (``booked_project``): the ledger's days, plus, for a stream, the days
    accepted in earlier batches.

    All requests go through one pair of joins on a worker-day key. Requests
    without a worker or a date get a key that matches nothing and is spread
    by ``seq``, so they never gather on a null key. The winners are a
    conditional minimum over the same rows, without a filter, so Spark reads
    and de-duplicates the requests once for both sides.
    """
    order = F.col("seq") if order is None else order
    resolved = F.col("worker_id").isNotNull() & F.col("shift_date").isNotNull()
    p = (prepared.withColumn("_order", F.struct(order.alias("k"), F.col("seq").alias("s")))
         .withColumn("project_title", stored_project(F.col("project"), case))
         .withColumn("_jw", F.when(resolved, F.col("worker_id")).otherwise(F.col("seq")))
         .withColumn("_jd", F.when(resolved, F.col("shift_date"))))
    candidate = F.when(resolved & (F.col("time_status") == VALID),
                       F.struct(F.col("_order").alias("o"), F.col("project_title").alias("p")))
    asked = p.select("_jw", "_jd", candidate.alias("_win"), F.lit(True).alias("_asked"))
    # The flag, not the project, says a day is taken: a project may be null.
    days = taken.select(F.col("worker_id").alias("_jw"), F.col("shift_date").alias("_jd"),
                        "booked_project", F.lit(True).alias("_taken"))
    # One row per worker-day holds both, so that requests are joined once; days that nobody asks for, or that
    # are free and have no winner, tell them nothing. The day number is a new key to Spark: it shuffles the
    # small side again, and adaptive execution can then split a hot worker-day.
    known = (days.unionByName(asked, allowMissingColumns=True).groupBy("_jw", "_jd")
             .agg(F.max("booked_project").alias("booked_project"), F.max("_taken").alias("_taken"), F.min("_win").alias("_win"),
                  F.max("_asked").alias("_asked"))
             .where(F.col("_asked") & (F.col("_taken") | F.col("_win").isNotNull()))
             .select("_jw", F.unix_date("_jd").alias("_day"), "booked_project", "_taken", "_win"))
    d = p.withColumn("_day", F.unix_date("_jd")).join(known, ["_jw", "_day"], "left").drop("_day")
    booked = F.col("_taken").isNotNull()
    has_winner = F.col("_win").isNotNull()
    is_winner = has_winner & (F.col("_order") == F.col("_win.o"))
    after_winner = has_winner & (F.col("_order") > F.col("_win.o"))
    outcome = (F.when(F.col("worker_id").isNull(), F.lit(UNKNOWN_WORKER))
               .when(F.col("shift_date").isNull(), F.lit(INVALID_DATE))
               .when(booked | after_winner, F.lit(CONFLICT))
               .when(is_winner, F.lit(ACCEPTED))
               .otherwise(F.col("time_status")))
    conflict = (F.when(~resolved, F.lit(None).cast("string"))
                .when(booked, F.col("booked_project"))
                .when(after_winner, F.col("_win.p")))
    out = d.select("*", outcome.alias("outcome"), conflict.alias("conflict_project"))
    accepted = F.col("outcome") == ACCEPTED
    return (out.withColumn("hours", F.when(accepted, span_hours(F.col("minutes"))))
            .withColumn("project_title", F.when(accepted, F.col("project_title")))
            .drop("_order", "_jw", "_jd", "_win", "booked_project", "_taken"))


DECISION_COLUMNS = ["seq", "worker_id", "shift_date", "outcome", "hours", "conflict_project", "project"]


def admit_shifts(requests: DataFrame, shifts: DataFrame, staff: DataFrame,
                 year: int = DEFAULT_YEAR, order: Column | None = None, case: str = "title",
                 match: str = "id_or_name", with_times: bool = False) -> DataFrame:
    """Decide every submission against the ledger, one shift per worker-day.

    One row per request ``seq`` with ``outcome`` (UNKNOWN_WORKER,
    INVALID_DATE, CONFLICT, INVALID_TIME, NON_POSITIVE_DURATION or
    ACCEPTED), the rounded ``hours`` and stored ``project`` of accepted
    requests (title case, or lower case with ``case="lower"``), and the
    project a conflict collided with. ``match`` chooses how worker
    references are read (see ``attach_workers``). ``with_times`` also keeps
    the typed ``start_time`` and ``end_time``, which accepted shifts are
    stored with.
    """
    d = decide_requests(prepared_requests(requests, staff, year, match), shifts, order, case)
    d = d.withColumn("project", F.col("project_title"))
    return d.select(*DECISION_COLUMNS, *(["start_time", "end_time"] if with_times else []))


FORM, CONSOLE = "form", "console"


def prepare_two_channels(requests: DataFrame, staff: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Checked submissions of two channels, with ``channel`` and ``project`` as it will be stored.

    A console entry names its worker by id and its date as ``DD-MM``; its
    project is stored in lower case. Any other submission comes from the form,
    where a name is picked from the roster (exact text; of namesakes, the last
    one listed) and the date is the day of ``submitted_at``; its project is
    stored in title case.
    """
    ref = unicode_trim(F.col("worker_ref"))
    console = F.coalesce(ref.rlike(INTEGER_PATTERN), F.lit(False))
    r = unique_requests(requests).withColumn("channel", F.when(console, F.lit(CONSOLE)).otherwise(F.lit(FORM)))
    console = F.col("channel") == CONSOLE
    key = F.when(console, ref.try_cast("bigint").cast("string")).otherwise(F.col("worker_ref"))
    # References that cannot match get a key of their own kind, spread by ``seq``.
    r = (r.withColumn("_kind", F.when(key.isNull(), F.lit("none")).when(console, F.lit("id")).otherwise(F.lit("name")))
         .withColumn("_key", F.coalesce(key, F.col("seq").cast("string"))))
    lookup = worker_lookup(staff).where("_kind = 'id'").unionByName(worker_lookup(staff, "exact_name"))
    dated = (r.join(lookup, ["_kind", "_key"], "left").drop("_kind", "_key")
             .withColumn("shift_date", F.when(console, day_month_date(F.col("date_text"), year))
                         .otherwise(F.col("submitted_at").cast("date")))
             .withColumn("project", F.when(console, lower_key(F.col("project"))).otherwise(title_case(F.col("project")))))
    return with_time_columns(dated)


def accepted_shifts(decisions: DataFrame, requests: DataFrame) -> DataFrame:
    """Ledger rows for accepted decisions, with the times exactly as typed."""
    times = unique_requests(requests, ["seq", "start_time", "end_time"])
    return (decisions.where(F.col("outcome") == ACCEPTED)
            .join(times, "seq", "left")
            .select("seq", "worker_id", "project", "hours", "shift_date", "start_time", "end_time"))


def append_shifts(shifts: DataFrame, accepted: DataFrame) -> DataFrame:
    """The ledger with accepted shifts added, keyed by ``seq``.

    A row whose ``seq`` the ledger already holds is not added again, so
    merging the same accepted rows twice changes nothing.
    """
    ledger = unique_shifts(shifts).select("seq", "worker_id", "project", "hours", "shift_date",
                                          "start_time", "end_time")
    new = (accepted.select(*ledger.columns).distinct()
           .join(ledger.select("seq"), "seq", "left_anti"))
    return ledger.unionByName(new)


def timesheet_entries(entries: DataFrame, logged_at=None) -> DataFrame:
    """Free-text clock entries as timesheet rows, one per ``seq``.

    The worker is kept as typed (no staff lookup). ``status`` is
    INVALID_TIME, NON_POSITIVE_DURATION or LOGGED; ``duration`` is the
    rounded hours of logged entries; ``logged_at`` is the entry time to the
    second, or the fixed ``logged_at`` timestamp when one is given (a clock
    for reruns and tests).
    """
    t = with_time_columns(unique_rows(entries, ["seq"]))
    entered = (F.col("entered_at") if logged_at is None else F.lit(logged_at)).cast("timestamp_ntz")
    # Subtracting the fraction keeps the wall-clock time; date_trunc would pass through the session's zone.
    seconds = F.extract(F.lit("SECOND"), entered)
    fraction = F.make_dt_interval(secs=seconds - F.floor(seconds))
    status = F.when(F.col("time_status") == VALID, F.lit(LOGGED)).otherwise(F.col("time_status"))
    return t.select("seq", "worker", "start_time", "end_time",
                    F.when(status == LOGGED, span_hours(F.col("minutes"))).alias("duration"),
                    status.alias("status"),
                    (entered - fraction).alias("logged_at"))
