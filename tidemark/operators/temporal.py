"""Encounter linkage and time-window features around ECGs and episodes.

No job here pairs all rows of a subject with each other.  Look-back flags join
on subject and a coarse time bin, with the evidence reduced to one row per day
first.  Histories put stays and questions in one order of time and carry the
latest end along, so a subject with a very long record costs in proportion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.exprs import minus_days, minus_years, strip, unwrap_id
from tidemark.operators.ordering import first_per_key
from tidemark.sources.tables import order_struct

def day_number(ts: Column) -> Column:
    """Whole days since 1970-01-01 of a timestamp."""
    return F.unix_date(F.to_date(ts))


def bins_between(lo: Column, hi: Column, width: int = 365) -> Column:
    """Array of the numbers of all ``width``-day bins that ``[lo, hi]`` touches (either order)."""
    a, b = day_number(F.least(lo, hi)), day_number(F.greatest(lo, hi))
    return F.sequence(F.floor(a / width), F.floor(b / width))


def packed_codes(prefix: str, n: int) -> Column:
    """Slots ``prefix1..prefixN`` as an array of trimmed non-blank codes, in
    slot order, repeats kept."""
    arr = F.array(*[strip(F.col(f"{prefix}{i}")) for i in range(1, n + 1)])
    return F.filter(arr, lambda c: c.isNotNull() & (c != ""))


# --------------------------------------------------------------------------
# Look-back flag: any event of the subject in [t - N days, t)
# --------------------------------------------------------------------------


def lookback_flags(anchors: DataFrame, events: DataFrame, days: int = 365) -> DataFrame:
    """Distinct ``(subject, t)`` anchors with ``flag``: the subject has an
    event with ``t - days <= time < t``.

    ``anchors`` has ``subject, t``; ``events`` has ``subject, time``.  Events
    are reduced to (subject, day, first, last) before the join, so each anchor
    meets at most ``days + 1`` rows per bin whatever the event volume.
    """
    width = days + 1
    ev = (
        events.filter(F.col("subject").isNotNull() & F.col("time").isNotNull())
        .groupBy("subject", day_number(F.col("time")).alias("_day"))
        .agg(F.min("time").alias("_first"), F.max("time").alias("_last"))
        .withColumn("_bin", F.floor(F.col("_day") / width))
    )
    a = (
        anchors.filter(F.col("subject").isNotNull() & F.col("t").isNotNull())
        .select("subject", "t")
        .distinct()
        .withColumn("_d", day_number(F.col("t")))
    )
    a = a.withColumn("_bin", F.explode(F.sequence(F.floor((F.col("_d") - days) / width), F.floor(F.col("_d") / width))))
    j = a.join(ev, ["subject", "_bin"]).filter(F.col("_day").between(F.col("_d") - days, F.col("_d")))
    inside = (F.col("_day") > F.col("_d") - days) & (F.col("_day") < F.col("_d"))
    same_day = (F.col("_day") == F.col("_d")) & (F.col("_first") < F.col("t"))
    edge_day = (F.col("_day") == F.col("_d") - days) & (F.col("_last") >= minus_days(F.col("t"), days))
    return j.groupBy("subject", "t").agg(F.max(inside | same_day | edge_day).alias("flag"))


def flag_anchors(rows: DataFrame, subject: Column, t: Column, events: DataFrame, days: int = 365,
                 name: str = "has_EHR_1yr_lookback") -> DataFrame:
    """Every row of ``rows`` with ``name``: whether its subject has an event
    in the ``days`` before ``t`` (false with no subject or time)."""
    keyed = rows.withColumn("subject", subject).withColumn("t", t)
    flags = lookback_flags(keyed.select("subject", "t"), events, days)
    return keyed.join(flags, ["subject", "t"], "left").withColumn(name, F.coalesce(F.col("flag"), F.lit(False)))


# --------------------------------------------------------------------------
# Episode histories
# --------------------------------------------------------------------------


def dad_evidence(dad: DataFrame, slots: str = "DXCODE", n: int = 25) -> DataFrame:
    """Abstract stays with both dates as ``(PATID, ev_episode, lo, hi, kind, codes)``."""
    return dad.filter(F.col("ADMITDATE_DT").isNotNull() & F.col("DISDATE_DT").isNotNull() & F.col("PATID").isNotNull()).select(
        "PATID",
        F.col("episode_order").alias("ev_episode"),
        F.col("ADMITDATE_DT").alias("lo"),
        F.col("DISDATE_DT").alias("hi"),
        F.lit("dad").alias("kind"),
        packed_codes(slots, n).alias("codes"),
    ).filter(F.size("codes") > 0)


def ed_evidence(ed: DataFrame, n: int = 10) -> DataFrame:
    """Emergency visits as point evidence ``(PATID, ev_episode, lo, hi, kind, codes)``."""
    return ed.filter(F.col("VISIT_DATE_DT").isNotNull() & F.col("PATID").isNotNull()).select(
        "PATID",
        F.col("episode_order").alias("ev_episode"),
        F.col("VISIT_DATE_DT").alias("lo"),
        F.col("VISIT_DATE_DT").alias("hi"),
        F.lit("ed").alias("kind"),
        packed_codes("DXCODE", n).alias("codes"),
    ).filter(F.size("codes") > 0)


def episode_history(episodes: DataFrame, evidence: DataFrame, days: int = 1825, mode: str = "inp ignore ed") -> DataFrame:
    """Per episode, the ascending distinct codes of the subject's other
    encounters overlapping ``[start - days, start - 1 day]`` (both ends
    inclusive).  Returns ``episode_order`` and ``codes`` ([] when none).

    For each code of a subject, stays and episodes are put in order of time and
    the latest end so far is carried along, so the work grows with the episodes
    and their codes and never with the pairs of episodes and stays.

    Modes: ``inp ignore ed`` (inpatient episodes use abstracts only, others
    everything), ``inp only`` (abstracts only), ``both``.
    """
    if mode not in ("inp ignore ed", "inp only", "both"):
        raise ValueError(f"unknown history mode {mode!r}")
    inpatient = F.coalesce(F.lower(F.col("type")) == "inp", F.lit(False))
    only_dad = {"inp only": F.lit(True), "both": F.lit(False), "inp ignore ed": inpatient}[mode]
    asked = episodes.filter(F.col("start_date").isNotNull() & F.col("PATID").isNotNull()).select(
        "PATID", only_dad.alias("only_dad"), F.col("episode_order").alias("episode"),
        minus_days(F.col("start_date"), 1).alias("at"), minus_days(F.col("start_date"), days).alias("since"),
    )
    # One row per code, stay start and episode, with its latest end: repeats add nothing.
    known = (
        evidence.withColumn("code", F.explode("codes"))
        .withColumn("only_dad", F.explode(F.when(F.col("kind") == "dad", F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(False)))))
        .groupBy("PATID", "only_dad", "code", F.col("lo").alias("at"), F.col("ev_episode").alias("episode")).agg(F.max("hi").alias("hi"))
    )
    questions = asked.join(known.select("PATID", "only_dad", "code").distinct(), ["PATID", "only_dad"])
    rows = known.withColumn("asks", F.lit(0)).unionByName(questions.withColumn("asks", F.lit(1)), allowMissingColumns=True)

    # Of all stays that began by then, the latest end, and the latest end in an
    # episode other than that one's: one of the two is not the asking episode's own.
    stay = F.when(F.col("asks") == 0, F.struct("hi", "episode"))
    so_far = Window.partitionBy("PATID", "only_dad", "code").orderBy("at", "asks", "episode", "hi").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = so_far.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("stay", stay).withColumn("best", F.max("stay").over(so_far)).withColumn("previous", F.max("stay").over(before))
    second = F.when(~F.col("stay.episode").eqNullSafe(F.col("previous.episode")) & F.col("previous").isNotNull(), F.least("stay", "previous"))
    rows = rows.withColumn("second", F.when(F.col("stay").isNotNull(), second)).withColumn("second", F.max("second").over(so_far))
    own = F.col("best.episode").eqNullSafe(F.col("episode"))
    latest = F.when(own, F.col("second.hi")).otherwise(F.col("best.hi"))
    codes = rows.filter("asks = 1").filter(latest >= F.col("since")).select(F.col("episode").alias("episode_order"), "code")
    lists = codes.groupBy("episode_order").agg(F.array_sort(F.collect_set("code")).alias("codes"))
    return episodes.select("episode_order").join(lists, "episode_order", "left").select(
        "episode_order", F.coalesce(F.col("codes"), F.array().cast("array<string>")).alias("codes")
    )


# --------------------------------------------------------------------------
# History flag over episode intervals
# --------------------------------------------------------------------------


def matching_episodes(dad: DataFrame, ed: DataFrame, pattern: str) -> DataFrame:
    """Distinct episode ids with an abstract or visit slot matching ``pattern``
    (an unanchored, case-sensitive regex; empty matches nothing)."""
    if not pattern:
        return dad.sparkSession.createDataFrame([], "episode_order string")

    def hits(df, n):
        return df.filter(F.exists(F.array(*[F.col(f"DXCODE{i}") for i in range(1, n + 1)]), lambda c: c.rlike(pattern))).select(
            "episode_order"
        )

    return hits(dad, 25).unionByName(hits(ed, 10)).filter(F.col("episode_order").isNotNull()).distinct()


def claim_evidence(claims: DataFrame, pattern: str, columns=("HLTH_DX_ICD9X_CODE_1", "HLTH_DX_ICD9X_CODE_2", "HLTH_DX_ICD9X_CODE_3")) -> DataFrame:
    """Claim end dates ``(PATID, _s, _e)`` of claims with a code matching
    ``pattern`` (unanchored; empty matches nothing), as point intervals."""
    present = [c for c in columns if c in claims.columns]
    if not present:
        raise ValueError("the claims table has none of the diagnosis code columns")
    if not pattern:
        return claims.sparkSession.createDataFrame([], "PATID bigint, _s timestamp_ntz, _e timestamp_ntz")
    hit = F.exists(F.array(*[F.col(c).cast("string") for c in present]), lambda c: c.rlike(pattern))
    return claims.filter(hit & F.col("SE_END_DATE").isNotNull()).select(
        F.col("PATID").cast("bigint").alias("PATID"),
        F.col("SE_END_DATE").cast("timestamp_ntz").alias("_s"),
        F.col("SE_END_DATE").cast("timestamp_ntz").alias("_e"),
    ).distinct()


def history_flag(ecg: DataFrame, episodes: DataFrame, evidence_episodes: DataFrame, years: int = 5,
                 claims: DataFrame | None = None) -> DataFrame:
    """ECG rows with ``has_history``: an evidence episode of the same subject
    overlaps ``[dateAcquired - years, end_date of the ECG's episode]``, or a
    matching claim (see :func:`claim_evidence`) ended inside that window."""
    ends = first_per_key(episodes, "episode_order", F.col("start_date"), ["end_date"]).select(
        "episode_order", F.col("end_date").alias("_hi")
    )
    rows = ecg.join(ends, "episode_order", "left").withColumn("_lo", minus_years(F.col("dateAcquired"), years))
    windows = rows.filter(F.col("_lo").isNotNull() & F.col("_hi").isNotNull() & F.col("PATID").isNotNull()).select(
        "PATID", "_lo", "_hi"
    ).distinct()
    ev = episodes.join(evidence_episodes, "episode_order", "left_semi").filter(
        F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
    ).select("PATID", F.col("start_date").alias("_s"), F.col("end_date").alias("_e")).distinct()
    if claims is not None:
        ev = ev.unionByName(claims).distinct()
    # A window is hit if, of all evidence that began by its end, the latest end is
    # not before its start.  Months are combined first, then the days inside one.
    month = F.trunc("at", "month").alias("month")
    known = ev.groupBy("PATID", F.col("_s").alias("at")).agg(F.max("_e").alias("end")).select("*", month)
    months = known.groupBy("PATID", "month").agg(F.max("end").alias("end"))
    asked = windows.withColumn("at", F.col("_hi")).select("*", month)
    asked_months = asked.select("PATID", "month").distinct()
    earlier = Window.partitionBy("PATID").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    lines = months.unionByName(asked_months, allowMissingColumns=True).groupBy("PATID", "month").agg(F.max("end").alias("end"))
    before = lines.withColumn("past", F.max("end").over(earlier)).select("PATID", "month", "past")
    inside = Window.partitionBy("PATID", "month").orderBy("at", "asks").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = known.withColumn("asks", F.lit(0)).unionByName(asked.withColumn("asks", F.lit(1)), allowMissingColumns=True)
    latest = merged.withColumn("latest", F.max("end").over(inside)).filter("asks = 1").join(before, ["PATID", "month"])
    found = latest.filter(F.greatest("latest", "past") >= F.col("_lo")).select("PATID", "_lo", "_hi", F.lit(True).alias("_hit"))
    return rows.join(found, ["PATID", "_lo", "_hi"], "left").withColumn(
        "has_history", F.coalesce(F.col("_hit"), F.lit(False))
    )


# --------------------------------------------------------------------------
# Nearest encounter of the same episode
# --------------------------------------------------------------------------


def nearest_in_episode(anchors: DataFrame, encounters: DataFrame, time_col: str, carry: list[str]) -> DataFrame:
    """Per distinct ``(episode_order, dateAcquired)``, the encounter of the
    same episode whose ``time_col`` is nearest (either direction), ties to the
    earlier time; encounters with a null time never win."""
    a = anchors.filter(F.col("episode_order").isNotNull() & F.col("dateAcquired").isNotNull()).select(
        "episode_order", "dateAcquired"
    ).distinct()
    e = encounters.filter(F.col("episode_order").isNotNull() & F.col(time_col).isNotNull()).select(
        "episode_order", time_col, *[c for c in carry if c != time_col]
    )
    gap = F.abs(F.timestamp_diff("MICROSECOND", F.col("dateAcquired"), F.col(time_col)))
    cols = [time_col] + [c for c in carry if c != time_col]
    best = a.join(e, "episode_order").groupBy("episode_order", "dateAcquired").agg(
        F.min_by(F.struct(*cols), F.struct(gap, *[F.col(c) for c in cols])).alias("_best")
    )
    return best.select("episode_order", "dateAcquired", *[F.col(f"_best.{c}").alias(c) for c in cols])


def link_nearest_encounter(ecg: DataFrame, dad: DataFrame, ed: DataFrame) -> DataFrame:
    """Each ECG row with the nearest abstract and emergency visit of its
    episode (exact text match on the episode id)."""
    base = ecg.select("PATID", unwrap_id(F.col("ecgId")).alias("ecg_id"), "dateAcquired", "episode_order")
    d = nearest_in_episode(base, dad, "ADMITDATE_DT", ["ADMITDATE_DT", "DISDATE_DT"])
    v = nearest_in_episode(base, ed, "VISIT_DATE_DT", ["VISIT_DATE_DT"])
    out = base.join(d, ["episode_order", "dateAcquired"], "left").join(v, ["episode_order", "dateAcquired"], "left")
    return out.select("PATID", "ecg_id", "dateAcquired", "episode_order", "ADMITDATE_DT", "DISDATE_DT", "VISIT_DATE_DT")


# --------------------------------------------------------------------------
# ECG to stay and admission linkage
# --------------------------------------------------------------------------


def link_encounters(records: DataFrame, admissions: DataFrame, edstays: DataFrame) -> DataFrame:
    """ECG-to-encounter linkage rows with encounter start and end times.

    Per ECG: an emergency link when either emergency id is set (admission
    ``ed_hadm_id``, else ``hosp_hadm_id``); a hospital link when
    ``hosp_hadm_id`` is set and there is no emergency link or the two
    admission ids differ; an unlinked row when no id is set.  Distinct rows.
    """
    r = records.filter(F.col("subject_id").isNotNull() & F.col("study_id").isNotNull())
    ed_link = F.col("ed_stay_id").isNotNull() | F.col("ed_hadm_id").isNotNull()
    hosp_link = F.col("hosp_hadm_id").isNotNull() & (
        ~ed_link | (F.col("ed_hadm_id").isNotNull() & (F.col("ed_hadm_id") != F.col("hosp_hadm_id")))
    )
    none = F.col("ed_stay_id").isNull() & F.col("ed_hadm_id").isNull() & F.col("hosp_hadm_id").isNull()

    def cand(cond, hadm, stay):
        return F.when(cond, F.struct(hadm.cast("bigint").alias("hadm_id"), stay.cast("bigint").alias("stay_id")))

    cands = F.array(
        cand(ed_link, F.coalesce(F.col("ed_hadm_id"), F.col("hosp_hadm_id")), F.col("ed_stay_id")),
        cand(hosp_link, F.col("hosp_hadm_id"), F.lit(None)),
        cand(none, F.lit(None), F.lit(None)),
    )
    links = r.select("subject_id", "study_id", "ecg_time", F.inline(F.filter(cands, lambda c: c.isNotNull()))).distinct()
    adm = first_per_key(admissions.filter(F.col("hadm_id").isNotNull()), "hadm_id", order_struct(), ["admittime", "dischtime"])
    stays = first_per_key(edstays.filter(F.col("stay_id").isNotNull()), "stay_id", order_struct(), ["intime", "outtime"])
    out = links.join(adm, "hadm_id", "left").join(stays, "stay_id", "left")
    return out.select(
        "subject_id",
        "study_id",
        "ecg_time",
        "hadm_id",
        F.col("admittime").alias("hosp_start_time"),
        F.col("dischtime").alias("hosp_end_time"),
        "stay_id",
        F.col("intime").alias("ed_start_time"),
        F.col("outtime").alias("ed_end_time"),
    )


def linkage_coverage(records: DataFrame, linkage: DataFrame) -> DataFrame:
    """How completely ECGs were linked to stays and admissions."""
    source_rows = records.count()
    stats = linkage.agg(
        F.count(F.lit(1)).alias("linkage_rows"),
        F.count_distinct("study_id").alias("distinct_studies"),
        F.count_if(F.col("hadm_id").isNotNull()).alias("with_hadm"),
        F.count_if(F.col("stay_id").isNotNull()).alias("with_stay"),
        F.count_if(F.col("hosp_start_time").isNotNull()).alias("with_hosp_times"),
        F.count_if(F.col("ed_start_time").isNotNull()).alias("with_ed_times"),
        F.count_if(F.col("hadm_id").isNotNull() & F.col("stay_id").isNotNull()).alias("both_ids"),
        F.count_if(F.col("hadm_id").isNull() & F.col("stay_id").isNull()).alias("unlinked"),
    )
    return stats.select(F.lit(source_rows).cast("bigint").alias("source_rows"), "*")


def anchor_times(records: DataFrame, admissions: DataFrame, edstays: DataFrame) -> DataFrame:
    """ECG rows with ``anchor_time``: the earliest of the ECG time, the linked
    stay's ``intime`` and the linked admission's ``admittime``."""
    adm = first_per_key(admissions.filter(F.col("hadm_id").isNotNull()), "hadm_id", order_struct(), ["admittime"]).select(
        F.col("hadm_id").alias("hosp_hadm_id"), "admittime"
    )
    stays = first_per_key(edstays.filter(F.col("stay_id").isNotNull()), "stay_id", order_struct(), ["intime"]).select(
        F.col("stay_id").alias("ed_stay_id"), "intime"
    )
    out = records.join(adm, "hosp_hadm_id", "left").join(stays, "ed_stay_id", "left")
    return out.withColumn("anchor_time", F.least(F.col("ecg_time"), F.col("intime"), F.col("admittime"))).drop(
        "intime", "admittime"
    )
