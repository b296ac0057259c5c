"""Random inputs (nulls and ties included) against plain-Python statements of
the rules."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lampworks.functions import votes
from lampworks.functions.paths import resolve_location

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

groups = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]),
                            st.one_of(st.none(), st.integers(min_value=0, max_value=4))),
                  min_size=1, max_size=40)


def _winner(values):
    seen = Counter(v for v in values if v is not None)
    if not seen:
        return None
    top = max(seen.values())
    return min(v for v, n in seen.items() if n == top)


def _all_winners(values):
    seen = Counter(v for v in values if v is not None)
    if not seen:
        return [], 0
    top = max(seen.values())
    return sorted(v for v, n in seen.items() if n == top), top


@SETTINGS
@given(rows=groups)
def test_votes_match_counting(spark, rows):
    df = spark.createDataFrame(rows, "g string, v int")
    tallied = votes.tally(df, ["g"], "v")
    got = {r.g: r.v for r in votes.winner(tallied, ["g"], "v").collect()}
    got_all = {r.g: (list(r.winners), r.votes) for r in votes.all_winners(tallied, ["g"], "v").collect()}
    by_group = {}
    for g, v in rows:
        by_group.setdefault(g, []).append(v)
    assert got == {g: _winner(vs) for g, vs in by_group.items()}
    assert got_all == {g: _all_winners(vs) for g, vs in by_group.items()}


def _normalise(path, base):
    if path is None:
        return None
    if path.lower().startswith(("http:", "https:")):
        return path
    out = []
    for seg in (path if path.startswith("/") else base + "/" + path).split("/"):
        if seg in ("", "."):
            continue
        if seg == "..":
            if out:
                out.pop()
        else:
            out.append(seg)
    return "/" + "/".join(out)


segments = st.lists(st.sampled_from(["..", ".", "", "a", "b", "ç", "x y"]), max_size=8)


@SETTINGS
@given(paths=st.lists(st.tuples(st.booleans(), segments), min_size=1, max_size=10))
def test_paths_match_rule(spark, paths):
    texts = [("/" if absolute else "") + "/".join(segs) for absolute, segs in paths]
    df = spark.createDataFrame([(t,) for t in texts], "p string")
    got = [r[0] for r in df.select(resolve_location("p", "/srv/base")).collect()]
    assert got == [_normalise(t, "/srv/base") for t in texts]
