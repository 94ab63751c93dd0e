"""Property tests on generated rows: joins, chunks and histogram totals."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from flightmart.operators import reports as R
from flightmart.operators import transforms as T
from flightmart.plans.loads import booking_chunks

SLOW = settings(max_examples=6, deadline=None)


@SLOW
@given(
    st.lists(st.integers(0, 30), min_size=1, max_size=60),
    st.sets(st.integers(0, 30), max_size=20),
)
def test_unique_right_keys_keep_the_left_row_count(spark, plane_types, known_types):
    planes = spark.createDataFrame(
        [(i, 100, t, 1) for i, t in enumerate(plane_types)],
        "airplane_id bigint, capacity int, type_id bigint, airline_id bigint",
    )
    types = spark.createDataFrame(
        [(t, f"T{t}", None) for t in sorted(known_types)] or [(999, "T", None)],
        "type_id bigint, identifier string, description string",
    )
    out = T.dim_airplane(planes, types)
    assert out.count() == len(plane_types)
    matched = out.where("type_identifier IS NOT NULL").count()
    assert matched == sum(1 for t in plane_types if t in known_types)


@settings(max_examples=50, deadline=None)
@given(st.integers(-1000, 1000), st.integers(0, 5000), st.integers(1, 700))
def test_chunks_are_disjoint_and_cover_their_range(start, length, step):
    chunks = booking_chunks(start, start + length, step)
    starts = [lo for lo, _ in chunks]
    assert starts == list(range(start, start + length, step))
    for (lo, hi), nxt in zip(chunks, chunks[1:]):
        assert hi == nxt[0] and hi - lo == step
    if chunks:
        assert chunks[0][0] == start and chunks[-1][1] >= start + length


@SLOW
@given(st.lists(st.one_of(st.none(), st.integers(-3000, 3000).map(lambda m: m / 60)), min_size=1, max_size=80))
def test_histogram_counts_sum_to_the_values(spark, delays):
    df = spark.createDataFrame([("r", d) for d in delays], "route string, delay_minutes double")
    bins = R.delay_histogram(df).collect()
    values = [d for d in delays if d is not None]
    if not values:
        assert bins == []
        return
    assert len(bins) == 50 and sum(b["count"] for b in bins) == len(values)
    assert bins[0]["lower"] <= min(values) and bins[-1]["upper"] >= max(values) - 1e-9
