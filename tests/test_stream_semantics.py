"""Jobs against a row-by-row stream simulation on generated inputs (made up for the tests).

The simulation handles one row at a time, as a stream processor does: the
row is processed, then the shared watermark advances and due timers fire.
It shares no code with the library.
"""

from __future__ import annotations

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventide.plans import lateness, timers, windows
from tables import BASE_MS, clicks, write_tables

EVENTS = st.lists(st.tuples(st.sampled_from(["u1", "u2", "u3"]), st.integers(0, 24_000)),
                  min_size=1, max_size=25)
SETTINGS = settings(max_examples=4, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])


def _folder(spark, tmp_path_factory, events):
    rows = clicks([(u, f"/p{i}", t) for i, (u, t) in enumerate(events)])
    return write_tables(spark, str(tmp_path_factory.mktemp("sim")), click_events=rows)


def _window(t, size=5000):
    return t - t % size


def simulate(events, delay, extra, lateness_ms=0):
    """Rows kept per (user, 5 s window), late and too-late rows, and the watermark after each row."""
    wm = None
    out = {"counts": defaultdict(int), "late": [], "side": [], "marks": []}
    for seq, (user, t) in enumerate(events, start=1):
        ws = _window(t)
        last = ws + 4999
        key = (user, ws)
        if wm is None or wm < last:
            out["counts"][key] += 1
        elif wm < last + lateness_ms:
            out["late"].append((key, seq))
        else:
            out["side"].append(seq)
        new = t - delay - extra
        wm = new if wm is None else max(wm, new)
        out["marks"].append(wm)
    return out


@SETTINGS
@given(events=EVENTS)
def test_late_drop_and_closing_watermark(spark, tmp_path_factory, events):
    src = _folder(spark, tmp_path_factory, events)
    sim = simulate(events, 2000, 1)
    expected = {}
    for (user, ws), n in sim["counts"].items():
        closing = next((m for m in sim["marks"] if m >= ws + 4999), None)
        expected[(user, ws)] = (n, closing)
    got = {(r.user, r.window_start_ms): (r.cnt, None if r.closing_wm is None else r.closing_wm - BASE_MS)
           for r in lateness.late_drop_window_count(spark, src)
           .withColumn("window_start_ms", F.unix_millis("window_start") - BASE_MS).collect()}
    assert got == expected


@SETTINGS
@given(events=EVENTS)
def test_allowed_lateness_and_side_output(spark, tmp_path_factory, events):
    src = _folder(spark, tmp_path_factory, events)
    sim = simulate(events, 0, 1, lateness_ms=1000)
    expected = []
    for key, n in sim["counts"].items():
        expected.append((key, 1, n))
    late_by_window = defaultdict(list)
    for key, seq in sim["late"]:
        late_by_window[key].append(seq)
    for key, seqs in late_by_window.items():
        on_time = sim["counts"].get(key, 0)
        for k, _ in enumerate(seqs, start=1):
            expected.append((key, (1 if on_time else 0) + k, on_time + k))
    got = [((r.user, r.ws), r.firing, r.cnt) for r in lateness.allowed_lateness_firings(spark, src)
           .withColumn("ws", F.unix_millis("window_start") - BASE_MS).collect()]
    assert sorted(got) == sorted(expected)
    side = sorted(r.seq for r in lateness.late_rows_side_output(spark, src).collect())
    assert side == sorted(sim["side"])


@SETTINGS
@given(events=EVENTS)
def test_tumbling_counts_drop_late_rows(spark, tmp_path_factory, events):
    src = _folder(spark, tmp_path_factory, events)
    wm, counts = None, defaultdict(int)
    for _, t in events:
        ws = _window(t)
        if wm is None or wm < ws + 4999:
            counts[ws] += 1
        wm = t - 1000 if wm is None else max(wm, t - 1000)
    got = {r.ws: r.cnt for r in windows.tumble_click_count(spark, src)
           .withColumn("ws", F.unix_millis("window_start") - BASE_MS).collect()}
    assert got == dict(counts)


def timer_run(events, delay_ms, setting_rule):
    """Per-user timers: ``setting_rule`` decides whether a row sets one; returns firings."""
    wm, pending, count, fired = None, {}, defaultdict(int), []
    for seq, (user, t) in enumerate(events, start=1):
        setting_rule(user, t, pending, count, seq)
        count[user] += 1
        new = t - 1
        advanced = wm is None or new > wm
        wm = new if wm is None else max(wm, new)
        if advanced:
            for (u, tm) in sorted(list(pending)):
                if tm <= wm:
                    fired.append((u, tm, seq, count[u]))
                    del pending[(u, tm)]
    for (u, tm) in sorted(pending):
        fired.append((u, tm, None, count[u]))
    return fired


@SETTINGS
@given(events=EVENTS)
def test_keyed_timers(spark, tmp_path_factory, events):
    src = _folder(spark, tmp_path_factory, events)

    def every_row(user, t, pending, count, seq):
        pending.setdefault((user, t + 1000), seq)

    expected = sorted({(u, tm, s) for u, tm, s, _ in timer_run(events, 1000, every_row)}, key=repr)
    got = sorted({(r.user, r.timer_ms - BASE_MS, r.fired_after_seq)
                  for r in timers.keyed_timer_firings(spark, src).collect()}, key=repr)
    assert got == expected


@SETTINGS
@given(events=EVENTS)
def test_periodic_count(spark, tmp_path_factory, events):
    src = _folder(spark, tmp_path_factory, events)

    def when_idle(user, t, pending, count, seq):
        if not any(u == user for u, _ in pending):
            pending[(user, t + 3000)] = seq

    expected = sorted((u, tm, c) for u, tm, _, c in timer_run(events, 3000, when_idle))
    got = sorted((r.user, r.timer_ms - BASE_MS, r.cnt) for r in timers.periodic_count(spark, src).collect())
    assert got == expected


@SETTINGS
@given(events=EVENTS)
def test_early_firing_windows(spark, tmp_path_factory, events):
    src = _folder(spark, tmp_path_factory, events)
    wm, seen, pending, counts, fired = None, set(), set(), defaultdict(int), []
    for seq, (user, t) in enumerate(events, start=1):
        ws = _window(t)
        if wm is None or wm < ws + 4999:
            if (user, ws) not in seen:
                seen.add((user, ws))
                pending |= {(user, ws, tick) for tick in (ws, ws + 1000, ws + 2000, ws + 3000, ws + 4000, ws + 4999)}
            counts[(user, ws)] += 1
        new = t - 1
        advanced = wm is None or new > wm
        wm = new if wm is None else max(wm, new)
        if advanced:
            for timer in sorted(p for p in pending if p[2] <= wm):
                fired.append((*timer, seq, counts[timer[:2]]))
                pending.discard(timer)
    fired += [(*timer, None, counts[timer[:2]]) for timer in sorted(pending)]
    got = [(r.user, r.ws, r.fire_ms - BASE_MS, r.fired_after_seq, r.cnt) for r in
           timers.window_early_fire(spark, src).withColumn("ws", F.unix_millis("window_start") - BASE_MS).collect()]
    assert sorted(got, key=repr) == sorted(fired, key=repr)


@SETTINGS
@given(events=EVENTS)
def test_trailing_count_literal_rule(spark, tmp_path_factory, events):
    src = _folder(spark, tmp_path_factory, events)
    wm, seen, kept = None, [], []
    for seq, (user, t) in enumerate(events, start=1):
        triggered = [pt for pu, pt in seen if pu == user and wm is not None and pt <= wm]
        if not triggered or t > max(triggered):
            kept.append((seq, user, t))
        seen.append((user, t))
        wm = t if wm is None else max(wm, t)
    expected = sorted((seq, user, t, sum(1 for _, u, x in kept if u == user and t - 5000 <= x <= t))
                      for seq, user, t in kept)
    got = sorted((r.seq, r.user, r.ts - BASE_MS, r.cnt) for r in timers.trailing_5s_click_count(spark, src).collect())
    assert got == expected


RULES = st.lists(st.tuples(st.sampled_from(["u1", "u2"]), st.sampled_from(["red", "green", None]),
                           st.integers(0, 26)), max_size=6)


CHANGES = st.lists(st.tuples(st.sampled_from(["+I", "-U", "+U", "-D", "+u", None]),
                             st.sampled_from(["a", "b", "a ", None]),
                             st.one_of(st.none(), st.integers(-5, 5))), min_size=1, max_size=20)


@SETTINGS
@given(changes=CHANGES)
def test_upsert_changelog_literal(spark, tmp_path_factory, changes):
    from eventide.plans import scores
    from tables import arrival

    rows = [(i + 1, op, name, score, arrival(i)) for i, (op, name, score) in enumerate(changes)]
    src = write_tables(spark, str(tmp_path_factory.mktemp("changes")), score_changes=rows)
    current, expected = {}, []
    for seq, op, name, score, _ in rows:
        if op not in ("+I", "+U", "-D") or name is None:
            continue
        if op == "-D":
            if name in current:
                expected.append((seq, 1, "-D", name, current.pop(name)))
        elif name in current:
            expected += [(seq, 1, "-U", name, current[name]), (seq, 2, "+U", name, score)]
            current[name] = score
        else:
            expected.append((seq, 1, "+I", name, score))
            current[name] = score
    got = [tuple(r) for r in scores.upsert_score_changelog(spark, src).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    snapshot = sorted((tuple(r) for r in scores.upsert_score_snapshot(spark, src).collect()), key=repr)
    assert snapshot == sorted(current.items(), key=repr)
