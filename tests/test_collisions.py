"""Test the shuffle volume of looking up recent feedback with the same tracking ID."""

from tests.support import at, collect_by_key, make_df, make_submission
from tests.volumes import shuffles
from thumbtrace.operators.uniqueness import with_last_collision
from thumbtrace.schemas import SUBMISSIONS_SCHEMA


def test_collision_lookup_shuffles_events_at_most_three_times(spark):
    rows = [
        make_submission(i, i * 100, tracking_id=f"track-{i // 2}") for i in range(400)
    ]
    requests_df = make_df(spark, rows, SUBMISSIONS_SCHEMA)
    with shuffles(spark) as shuffle_metrics:
        result_df = with_last_collision(requests_df, 3600, newly_stored=requests_df)
        collision_times = collect_by_key(
            result_df, "submission_id", "last_collision_at"
        )
    assert collision_times == {
        i: at((i - 1) * 100) if i % 2 else None for i in range(400)
    }
    assert shuffle_metrics["rows"] <= 3 * 2 * len(rows)
