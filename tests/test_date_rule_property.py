"""The strict date rule agrees with Python's calendar on generated text."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerline.functions import parse_iso_date

SHAPE = re.compile(r"\d{4}-\d{2}-\d{2}(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?)?")


def expected(text):
    if text is None or not SHAPE.fullmatch(text):
        return None
    try:
        return dt.date(int(text[0:4]), int(text[5:7]), int(text[8:10]))
    except ValueError:
        return None


digits = st.integers(min_value=0, max_value=99).map(lambda n: f"{n:02d}")
candidates = st.one_of(
    st.builds(lambda y, m, d, t: f"{y:04d}-{m}-{d}{t}", st.integers(1, 9999), digits, digits,
              st.sampled_from(["", "T10:00:00", "T23:59", "T24:00:00", " 10:00", "T10:00:00Z", "x"])),
    st.text(alphabet="0123456789-/T: NA", max_size=14),
)


@settings(max_examples=300, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(candidates, min_size=1, max_size=40))
def test_strict_dates_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_iso_date("v")).collect()]
    assert got == [expected(v) for v in values]
