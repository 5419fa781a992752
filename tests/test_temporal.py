"""Time-window joins against brute-force loops over small made-up rows."""

# Every patient, stay, code and time in this file is made up for the tests.

import datetime as dt
import random

from tidemark.operators import temporal

T0 = dt.datetime(2015, 6, 15, 12, 0, 0)


def test_lookback_edges(spark):
    # One subject, one anchor, events exactly on and around both window edges.
    t = T0
    events = [
        ("a", t - dt.timedelta(days=365)),                 # lower edge: counts
        ("b", t - dt.timedelta(days=365, microseconds=1)),  # just outside
        ("c", t),                                           # the anchor time itself: excluded
        ("d", t - dt.timedelta(microseconds=1)),            # just before: counts
        ("e", t + dt.timedelta(days=1)),                    # after: excluded
    ]
    expect = {"a": True, "b": False, "c": False, "d": True, "e": False}
    for subject, when in events:
        ev = spark.createDataFrame([(subject, when)], "subject string, time timestamp_ntz")
        an = spark.createDataFrame([(subject, t)], "subject string, t timestamp_ntz")
        got = temporal.lookback_flags(an, ev).collect()
        flag = bool(got and got[0]["flag"])
        assert flag == expect[subject], subject


def test_lookback_matches_brute_force(spark):
    rng = random.Random(7)
    events, anchors = [], []
    for s in ["1", "2", "3"]:
        for _ in range(60):
            events.append((s, T0 + dt.timedelta(days=rng.randint(-900, 900), seconds=rng.randint(0, 86399))))
        for _ in range(25):
            anchors.append((s, T0 + dt.timedelta(days=rng.randint(-900, 900), seconds=rng.randint(0, 86399))))
    # Anchors placed exactly 365 days after an event, and on an event.
    anchors += [("1", events[0][1] + dt.timedelta(days=365)), ("2", events[70][1])]
    anchors.append((None, T0))
    events.append((None, T0))
    ev = spark.createDataFrame(events, "subject string, time timestamp_ntz")
    an = spark.createDataFrame(anchors, "subject string, t timestamp_ntz")
    got = {(r["subject"], r["t"]): r["flag"] for r in temporal.lookback_flags(an, ev).collect()}
    for s, t in set(anchors):
        if s is None:
            continue
        want = any(es == s and t - dt.timedelta(days=365) <= et < t for es, et in events)
        assert got.get((s, t), False) == want, (s, t)


def test_episode_history_matches_brute_force(spark):
    rng = random.Random(3)
    episodes, evidence = [], []
    for p in (1, 2):
        for k in range(12):
            start = T0 + dt.timedelta(days=rng.randint(-2500, 2500))
            episodes.append((f"{p}_{k}", p, start, "INP" if k % 3 == 0 else "ED "))
        for k in range(30):
            lo = T0 + dt.timedelta(days=rng.randint(-4500, 2500), hours=rng.randint(0, 23))
            hi = lo + dt.timedelta(days=rng.randint(-1, 20))
            kind = "dad" if k % 2 else "ed"
            if kind == "ed":
                hi = lo
            ep = f"{p}_{rng.randint(0, 14)}" if k % 5 else None
            evidence.append((p, ep, lo, hi, kind, [f"C{rng.randint(0, 9)}", f"C{rng.randint(0, 9)}"]))
    # A stay ending exactly on the lower edge and one starting on the start date.
    e0 = episodes[0]
    evidence.append((1, "other", e0[2] - dt.timedelta(days=1900), e0[2] - dt.timedelta(days=1825), "dad", ["EDGE_LO"]))
    evidence.append((1, "other", e0[2], e0[2] + dt.timedelta(days=2), "dad", ["ON_START"]))
    ep_df = spark.createDataFrame(episodes, "episode_order string, PATID bigint, start_date timestamp_ntz, type string")
    ev_df = spark.createDataFrame(
        evidence, "PATID bigint, ev_episode string, lo timestamp_ntz, hi timestamp_ntz, kind string, codes array<string>"
    )
    for mode in ("inp ignore ed", "inp only", "both"):
        got = {r["episode_order"]: list(r["codes"]) for r in temporal.episode_history(ep_df, ev_df, 1825, mode).collect()}
        for eo, p, start, typ in episodes:
            wlo, whi = start - dt.timedelta(days=1825), start - dt.timedelta(days=1)
            codes = set()
            for ep_p, ev_ep, lo, hi, kind, cs in evidence:
                if ep_p != p or ev_ep == eo or not (lo <= whi and hi >= wlo):
                    continue
                if mode == "inp only" and kind != "dad":
                    continue
                if mode == "inp ignore ed" and kind != "dad" and typ.lower() == "inp":
                    continue
                codes.update(cs)
            assert got[eo] == sorted(codes), (mode, eo)
    assert "EDGE_LO" in {c for cs in got.values() for c in cs}
    assert "ON_START" not in got[e0[0]]


def test_history_flag_window(spark):
    ecg = spark.createDataFrame(
        [(1, "e1", dt.datetime(2020, 2, 29, 8, 0), "1_a"), (1, "e2", None, "1_a"), (1, "e3", dt.datetime(2020, 3, 1), None),
         (2, "e4", dt.datetime(2020, 3, 1), "2_a")],
        "PATID bigint, ecgId string, dateAcquired timestamp_ntz, episode_order string",
    )
    episodes = spark.createDataFrame(
        [("1_a", 1, dt.datetime(2020, 2, 28), dt.datetime(2020, 3, 5)),
         ("1_old", 1, dt.datetime(2014, 1, 1), dt.datetime(2015, 2, 28, 8, 0)),
         ("2_a", 2, dt.datetime(2020, 2, 28), dt.datetime(2020, 3, 5)),
         ("2_old", 2, dt.datetime(2014, 1, 1), dt.datetime(2015, 2, 27))],
        "episode_order string, PATID bigint, start_date timestamp_ntz, end_date timestamp_ntz",
    )
    evidence = spark.createDataFrame([("1_old",), ("2_old",)], "episode_order string")
    got = {r["ecgId"]: r["has_history"] for r in temporal.history_flag(ecg, episodes, evidence).collect()}
    # 2020-02-29 minus five years is 2015-02-28 08:00, exactly the old episode's end.
    assert got == {"e1": True, "e2": False, "e3": False, "e4": False}


def test_nearest_encounter_ties_to_earlier(spark):
    t = dt.datetime(2018, 5, 10, 12, 0)
    ecg = spark.createDataFrame([(1, "N'x'", t, "1_1"), (1, "N'y'", t, None)],
                                "PATID bigint, ecgId string, dateAcquired timestamp_ntz, episode_order string")
    dad = spark.createDataFrame(
        [("1_1", t - dt.timedelta(hours=2), t), ("1_1", t + dt.timedelta(hours=2), t + dt.timedelta(days=1)), ("1_1", None, None)],
        "episode_order string, ADMITDATE_DT timestamp_ntz, DISDATE_DT timestamp_ntz",
    )
    ed = spark.createDataFrame([("1_1", t + dt.timedelta(minutes=5))], "episode_order string, VISIT_DATE_DT timestamp_ntz")
    rows = {r["ecg_id"]: r for r in temporal.link_nearest_encounter(ecg, dad, ed).collect()}
    assert rows["x"]["ADMITDATE_DT"] == t - dt.timedelta(hours=2)
    assert rows["x"]["VISIT_DATE_DT"] == t + dt.timedelta(minutes=5)
    assert rows["y"]["ADMITDATE_DT"] is None


def test_linkage_golden(spark):
    recs = spark.createDataFrame(
        [(1, 1, T0, 101, 201, None), (1, 2, T0, None, None, 202), (1, 3, T0, None, None, None),
         (1, 4, T0, 104, 204, 204), (1, 5, T0, 105, 205, 305), (1, 5, T0, 105, 205, 305)],
        "subject_id bigint, study_id bigint, ecg_time timestamp_ntz, ed_stay_id bigint, ed_hadm_id bigint, hosp_hadm_id bigint",
    )
    adm = spark.createDataFrame([(1, 201, T0, T0, "a", 0)], "subject_id bigint, hadm_id bigint, admittime timestamp_ntz, dischtime timestamp_ntz, _file string, _row bigint")
    stays = spark.createDataFrame([(1, 101, T0, T0, "s", 0)], "subject_id bigint, stay_id bigint, intime timestamp_ntz, outtime timestamp_ntz, _file string, _row bigint")
    got = {(r["hadm_id"], r["stay_id"]) for r in temporal.link_encounters(recs, adm, stays).collect()}
    assert got == {(201, 101), (202, None), (None, None), (204, 104), (205, 105), (305, None)}


def test_history_flag_counts_matching_claims(spark):
    ecg = spark.createDataFrame([(1, "e1", dt.datetime(2020, 3, 1), "1_a"), (2, "e2", dt.datetime(2020, 3, 1), "2_a")],
                                "PATID bigint, ecgId string, dateAcquired timestamp_ntz, episode_order string")
    episodes = spark.createDataFrame(
        [("1_a", 1, dt.datetime(2020, 2, 28), dt.datetime(2020, 3, 5)), ("2_a", 2, dt.datetime(2020, 2, 28), dt.datetime(2020, 3, 5))],
        "episode_order string, PATID bigint, start_date timestamp_ntz, end_date timestamp_ntz",
    )
    claims = spark.createDataFrame(
        [(1, dt.datetime(2016, 1, 1), "4019", None, None), (2, dt.datetime(2014, 1, 1), "4019", None, None),
         (2, dt.datetime(2019, 1, 1), "250", None, None)],
        "PATID bigint, SE_END_DATE timestamp_ntz, HLTH_DX_ICD9X_CODE_1 string, HLTH_DX_ICD9X_CODE_2 string, HLTH_DX_ICD9X_CODE_3 string",
    )
    none = spark.createDataFrame([], "episode_order string")
    flags = temporal.history_flag(ecg, episodes, none, claims=temporal.claim_evidence(claims, "^40[1-5]"))
    assert {r["ecgId"]: r["has_history"] for r in flags.collect()} == {"e1": True, "e2": False}
    assert temporal.claim_evidence(claims, "").count() == 0


def test_comorbidity_window_edges(spark):
    from tidemark.operators import cohorts

    anchor = dt.datetime(2020, 6, 1, 12, 0)
    lo = dt.datetime(2015, 6, 1, 12, 0)
    ends = {
        1: lo,                                    # exactly on the lower edge: counts
        2: lo - dt.timedelta(microseconds=1),     # just before it, same day: no
        3: anchor,                                # exactly at the anchor: counts
        4: anchor + dt.timedelta(microseconds=1), # just after, same day: no
        5: dt.datetime(2018, 1, 1),               # inside: counts
    }
    for case, end in ends.items():
        records = spark.createDataFrame(
            [("f", 0, 1, 100, None, anchor, None, None, None)],
            "_file string, _row bigint, subject_id bigint, study_id bigint, hosp_hadm_id bigint, anchor_time timestamp_ntz, "
            "ed_diag_ed string, hosp_diag_hosp string, all_diag_all string",
        )
        admissions = spark.createDataFrame([(1, 7, end - dt.timedelta(days=2), end, "a", 0)],
                                           "subject_id bigint, hadm_id bigint, admittime timestamp_ntz, dischtime timestamp_ntz, _file string, _row bigint")
        diagnoses = spark.createDataFrame([(1, 7, "I10 ", 10)], "subject_id bigint, hadm_id bigint, icd_code string, icd_version int")
        row = cohorts.comorbidity_flags(records, records, admissions, diagnoses).first()
        assert row["hx_circulatory"] == (1 if case in (1, 3, 5) else 0), case
        assert row["hx_endocrine"] == 0
