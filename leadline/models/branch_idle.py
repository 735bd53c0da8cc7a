"""Predict the probability that a branch's tip is unchanged at its repository's next non-empty snapshot."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, log1p, sequence, when

from leadline.cluster import materialize
from leadline.functions.ref_names import MAIN_BRANCH, branch_prefix
from leadline.functions.times import calendar_days_between
from leadline.models import regression
from leadline.operators.joins import join_lookup
from leadline.reports.branches import (
    POSITION_KEY,
    shift_positions,
    build_snapshot_timeline,
)
from leadline.schemas import SNAPSHOT_KEY

# Number of earlier snapshots that a branch is compared with.
LOOKBACK_SNAPSHOTS = 3

SNAPSHOTS_PER_SLICE = 10_000


def build_branch_observations(
    snapshots: DataFrame, branches: DataFrame, slice_size: int = SNAPSHOTS_PER_SLICE
) -> DataFrame:
    """Return each branch row that has a next snapshot, with its ``stays_idle`` label and lag features.

    ``steps_left`` counts the later non-empty snapshots. ``same_N`` is true if the tip was the same N snapshots ago,
    false if it differed, and null if the branch has not existed continuously since then. A branch's rows are split
    into slices that overlap just enough for these comparisons, so window partitions do not grow with its age.
    """
    position = col("position")
    slices = sequence(
        floor((position - 1) / slice_size),
        floor((position + LOOKBACK_SNAPSHOTS) / slice_size),
    )
    slice_window = Window.partitionBy("repo_name", "branch_name", "slice").orderBy(
        position
    )

    def has_same_tip(lag: int) -> Column:
        is_contiguous = F.lag(position, lag).over(slice_window) == position - lag
        return when(
            is_contiguous,
            F.lag("commit_hash", lag).over(slice_window) == col("commit_hash"),
        )

    lag_features = {
        f"same_{lag}": has_same_tip(lag) for lag in range(1, LOOKBACK_SNAPSHOTS + 1)
    }
    return materialize(
        join_lookup(
            branches, _build_snapshot_context(snapshots, branches), SNAPSHOT_KEY
        )
        .withColumn("slice", explode(slices))
        .withColumns(lag_features | {"stays_idle": has_same_tip(-1).eqNullSafe(True)})
        .where((col("slice") == floor(position / slice_size)) & (col("steps_left") > 0))
        .drop("slice", "commit_hash")
    )


def train(observations: DataFrame, model_path: str) -> None:
    """Train on the snapshots before each repository's second-to-last, and save the model to a new path."""
    training_set = observations.where(col("steps_left") > 1)
    regression.fit(
        training_set, _feature_columns(), col("stays_idle"), "binomial"
    ).save(model_path)


def score(observations: DataFrame, model_path: str) -> DataFrame:
    """Predict a ``probability`` for the branches of each second-to-last snapshot, the latest with a known label."""
    held_out = observations.where(col("steps_left") == 1)
    scored = regression.predict(
        regression.load(model_path), held_out, _feature_columns(), "probability"
    )
    return scored.select(
        "repo_name", "branch_name", "snapshot_id", "stays_idle", "probability"
    )


def _build_snapshot_context(snapshots: DataFrame, branches: DataFrame) -> DataFrame:
    timeline = build_snapshot_timeline(snapshots, branches)
    timeline_lengths = timeline.groupBy("repo_name").agg(
        F.max("position").alias("length")
    )
    return materialize(
        join_lookup(timeline, timeline_lengths, ["repo_name"])
        .join(
            shift_positions(timeline, 1, previous_time="snapshot_timestamp"),
            POSITION_KEY,
            "left",
        )
        .select(
            *SNAPSHOT_KEY,
            "position",
            "branch_rows",
            (col("length") - col("position")).alias("steps_left"),
            F.abs(calendar_days_between("previous_time", "snapshot_timestamp")).alias(
                "pause_days"
            ),
        )
    )


def _feature_columns() -> list[Column]:
    """Build the features. Counts are log-bucketed, so any dataset reduces to a few thousand distinct vectors."""
    lag_features = [col(f"same_{lag}") for lag in range(1, LOOKBACK_SNAPSHOTS + 1)]
    is_main = col("branch_name") == MAIN_BRANCH
    log_counts = [F.round(log1p(name)) for name in ("branch_rows", "pause_days")]
    return [
        *lag_features,
        *[~is_same for is_same in lag_features],
        is_main,
        is_main & lag_features[0],
        branch_prefix("branch_name") == "",
        col("position") == 1,
        *log_counts,
        *[when(is_main, log_count) for log_count in log_counts],
    ]
