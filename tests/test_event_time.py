"""ISO-8601 parsing compared with a plain-Python reading of the same grammar on generated text."""

from datetime import timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import feed_oracle
from museflow.functions import event_time

digits = st.text(alphabet="0123456789", min_size=1, max_size=3)
two = st.integers(min_value=0, max_value=99).map(lambda n: f"{n:02d}")
date_part = st.builds(
    lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}",
    st.integers(min_value=1, max_value=9999), st.integers(min_value=0, max_value=13), st.integers(min_value=0, max_value=32),
)
time_part = st.one_of(
    st.just(""),
    st.builds(lambda sep, h: f"{sep}{h}", st.sampled_from(["T", " ", "t", "  "]), two),
    st.builds(lambda sep, h, m: f"{sep}{h}:{m}", st.sampled_from(["T", " "]), two, two),
    st.builds(lambda h, m, s: f"T{h}:{m}:{s}", two, two, two),
    st.builds(lambda h, m, s, f: f"T{h}:{m}:{s}.{f}", two, two, two, st.text(alphabet="0123456789", min_size=0, max_size=8)),
)
zone = st.one_of(st.just(""), st.just("Z"), st.just("z"),
                 st.builds(lambda sg, h, m: f"{sg}{h}:{m}", st.sampled_from(["+", "-"]), two, two),
                 st.builds(lambda sg, h: f"{sg}{h}", st.sampled_from(["+", "-"]), two))
iso_like = st.builds(lambda d, t, z, tail: d + t + z + tail, date_part, time_part, zone,
                     st.sampled_from(["", "", "", " ", "\n", "x"]))
texts = st.lists(st.one_of(iso_like, st.text(max_size=12), digits), min_size=50, max_size=200)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture])
@given(texts)
def test_parse_matches_grammar(spark, samples):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(samples)], "i int, s string")
    rows = event_time.with_event_time(df, "s", "t").select("i", "t.*").collect()
    for r in rows:
        text = samples[r.i]
        expected = feed_oracle.parse_at(text)
        assert r.ok == (expected is not None), text
        if expected is not None:
            wall, instant, kind = expected
            assert r.wall_clock == wall, text
            assert r.instant.replace(tzinfo=timezone.utc) == instant, text
            assert r.offset_kind == kind, text
