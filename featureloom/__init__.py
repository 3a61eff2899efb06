"""Build time-series features on Spark and cache them for reuse, keyed by their inputs."""

from featureloom.operators.custom import (
    FrameFunction,
    SeriesFunction,
    TableFunction,
    UserFunction,
    on_arrays,
)
from featureloom.operators.expanding import ExpandingAverage
from featureloom.operators.features import (
    DailyTrend,
    Feature,
    GroupAverage,
    RollingAverage,
    SharedPassFeature,
    add_features,
)
from featureloom.operators.fingerprints import fingerprint, profile
from featureloom.operators.history import History
from featureloom.operators.intervals import interval_join
from featureloom.operators.lagged import GroupAverageToDate, Previous
from featureloom.operators.overlaps import (
    Period,
    merge_overlaps,
    overlap_join,
    with_overlap_totals,
)
from featureloom.operators.sampling import weighted_sample
from featureloom.operators.sessions import Sessions
from featureloom.operators.time_spans import TimeSpanAverage
from featureloom.plans.identity import identify
from featureloom.plans.preview import preview_run
from featureloom.plans.runner import FeatureRun, run_features
from featureloom.registry.store import FeatureRegistry, UnreadableFeatureError
from featureloom.session import build_session
from featureloom.sources.tables import StoredTable
from featureloom.sources.workspace import stage, store

__all__ = [
    "DailyTrend",
    "ExpandingAverage",
    "Feature",
    "FeatureRegistry",
    "FeatureRun",
    "FrameFunction",
    "GroupAverage",
    "GroupAverageToDate",
    "History",
    "Period",
    "Previous",
    "RollingAverage",
    "SeriesFunction",
    "Sessions",
    "SharedPassFeature",
    "StoredTable",
    "TableFunction",
    "TimeSpanAverage",
    "UnreadableFeatureError",
    "UserFunction",
    "add_features",
    "build_session",
    "fingerprint",
    "identify",
    "interval_join",
    "merge_overlaps",
    "on_arrays",
    "overlap_join",
    "preview_run",
    "profile",
    "run_features",
    "stage",
    "store",
    "weighted_sample",
    "with_overlap_totals",
]
