"""Jobs over the raw trip table and its decision table.

The decision table has one row per trip id: A1 passenger count, A2 rate code,
A3 payment type, A4 the tip flag (1 when a tip was paid), A5 airport fee and
the label ``class``, the sending company; rows with a missing value are
dropped.  Raw-table jobs read every row, re-sent copies included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import encode, prepare, profile, sampling, splits
from ..operators.prepare import ATTRIBUTES, DECISION_COLUMNS, LABEL, TRIP_KEY, TRIP_SOURCE_COLUMNS
from ..plans.training import split_rows
from ..sources.tables import read_trips
from .common import trip_table, work

# Output names of the six classifier columns, and the trip columns they come from.
CLASSIFIER_COLUMNS = dict(zip(DECISION_COLUMNS, TRIP_SOURCE_COLUMNS))


def _decision_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_table(spark, data_dir).rows


def _decision_out(df: DataFrame) -> DataFrame:
    return df.select(TRIP_KEY, *DECISION_COLUMNS)


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw trip table with the schema stored in its files, every row as stored."""
    return read_trips(spark, data_dir)


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six classifier columns in attribute order, then the label."""
    return prepare.select_columns(read_trips(spark, data_dir), TRIP_SOURCE_COLUMNS)


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six columns renamed by position to A1..A5 and class, with the trip id."""
    return prepare.rename_columns(read_trips(spark, data_dir), TRIP_SOURCE_COLUMNS, DECISION_COLUMNS, keep=(TRIP_KEY,))


def binarize(spark: SparkSession, data_dir: str, threshold: float = 0.0) -> DataFrame:
    """Tip flag per raw row: 1 when the tip is above ``threshold`` or NaN, else 0."""
    trips = read_trips(spark, data_dir)
    return trips.select(TRIP_KEY, "tip_amount", prepare.binarize(F.col("tip_amount"), threshold).alias("tip_flag"))


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with a passenger count (NaN kept)."""
    trips = read_trips(spark, data_dir).select(TRIP_KEY, "passenger_count")
    return prepare.filter_not_null(trips, "passenger_count")


def filter_class(spark: SparkSession, data_dir: str, value: int = 6) -> DataFrame:
    """Raw rows of one sending company."""
    trips = read_trips(spark, data_dir).select(TRIP_KEY, "VendorID")
    return prepare.filter_class(trips, "VendorID", value)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows without a null or NaN in any classifier column, values unchanged."""
    trips = read_trips(spark, data_dir).select(TRIP_KEY, *TRIP_SOURCE_COLUMNS)
    return prepare.drop_incomplete(trips, TRIP_SOURCE_COLUMNS)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null and NaN counts of the six classifier columns, named A1..A5 and class."""
    return profile.null_profile(read_trips(spark, data_dir), CLASSIFIER_COLUMNS)


def distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null values of the six decision columns, before cleaning."""
    rows = prepare.trip_attributes(read_trips(spark, data_dir))
    return profile.distinct_profile(rows, DECISION_COLUMNS)


def row_count(spark: SparkSession, data_dir: str, value: int = 1) -> DataFrame:
    """All raw rows, rows with a passenger count, and rows of company ``value``."""
    return profile.row_count(read_trips(spark, data_dir), "passenger_count", "VendorID", value)


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.class_counts(_decision_rows(spark, data_dir), LABEL)


def class_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.class_labels(_decision_rows(spark, data_dir), LABEL)


def minority_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.minority_class(class_counts(spark, data_dir))


def majority_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.majority_class(class_counts(spark, data_dir))


def limit_rows(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """A repeatable preview: the ``n`` decision rows with the smallest trip ids."""
    return prepare.limit_rows(_decision_out(_decision_rows(spark, data_dir)), n, [TRIP_KEY])


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision rows and, once more, the rows of the rarest class (as oversampling adds them)."""
    return sampling.repeat_rarest(_decision_out(_decision_rows(spark, data_dir)), LABEL)


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, nulls, NaN and exact distinct values of every raw trip column."""
    return profile.profile_table(read_trips(spark, data_dir))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct value estimates of every raw trip column."""
    return profile.approx_distinct_profile(read_trips(spark, data_dir))


def approx_class_share(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Label shares in a seeded sample of trip ids."""
    return profile.sampled_class_share(_decision_rows(spark, data_dir), TRIP_KEY, LABEL, fraction, seed)


def root_impurity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gini and entropy of the decision table's label distribution."""
    return profile.root_impurity(class_counts(spark, data_dir))


def pattern_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (A1..A5, class) patterns with their row counts."""
    return profile.pattern_weights(_decision_rows(spark, data_dir), ATTRIBUTES, LABEL)


def pattern_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature patterns carrying two or more labels."""
    return profile.pattern_conflicts(pattern_weights(spark, data_dir), ATTRIBUTES, LABEL)


def bins_check(spark: SparkSession, data_dir: str, max_bins: int = 32) -> DataFrame:
    """Per feature: categories, bins needed (one extra for unseen values), and whether they fit."""
    counts = encode.category_counts(_decision_rows(spark, data_dir), ATTRIBUTES)
    found = F.array(*[F.struct(F.lit(a).alias("feature"), F.count_if(F.col("column_name") == a).alias("n_categories")) for a in ATTRIBUTES])
    return counts.agg(found.alias("found")).select(F.inline("found")).select(
        "feature",
        "n_categories",
        (F.col("n_categories") + 1).alias("bins_needed"),
        (F.col("n_categories") + 1 <= F.lit(max_bins)).alias("fits"),
    )


def best_first_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best root split of each feature under Gini and entropy, with its gain."""
    return splits.best_first_splits(_decision_rows(spark, data_dir), ATTRIBUTES, LABEL)


def prepare_decision_table(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Project, rename, binarize and clean the trips, write the decision table, read it back."""
    out = f"{work(spark, 'prepare_decision_table', work_dir)}/decision_table"
    _decision_out(_decision_rows(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


def random_split(spark: SparkSession, data_dir: str, seed: int = 42, train_fraction: float = 0.7) -> DataFrame:
    """'train' or 'test' per trip id by a seeded draw on the id."""
    rows = split_rows(trip_table(spark, data_dir), seed, train_fraction)
    return rows.select(TRIP_KEY, "part")


def sample_with_replacement(spark: SparkSession, data_dir: str, fraction: float = 2.5, seed: int = 42) -> DataFrame:
    """Poisson(fraction) copies per trip id; ids with none are absent."""
    rows = _decision_rows(spark, data_dir)
    return sampling.sample_with_replacement(rows, TRIP_KEY, fraction, seed).select(TRIP_KEY, "copies")


def sample_without_replacement(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Trip ids kept with probability ``fraction``."""
    rows = _decision_rows(spark, data_dir)
    return sampling.sample_without_replacement(rows, TRIP_KEY, fraction, seed).select(TRIP_KEY)


def oversample(spark: SparkSession, data_dir: str, seed: int = 42, mode: str = "even") -> DataFrame:
    """Copies per trip id so that every class reaches about the commonest class's size."""
    rows = _decision_rows(spark, data_dir)
    return sampling.oversample(rows, TRIP_KEY, LABEL, seed, mode)


def undersample(spark: SparkSession, data_dir: str, seed: int = 42, mode: str = "even") -> DataFrame:
    """Trip ids kept so that every class shrinks to about the rarest class's size."""
    rows = _decision_rows(spark, data_dir)
    return sampling.undersample(rows, TRIP_KEY, LABEL, seed, mode).select(TRIP_KEY, LABEL)


def rebalance_training_set(
    spark: SparkSession, data_dir: str, sampling_name: str = "oversampling", seed: int = 42, mode: str = "even"
) -> DataFrame:
    """Split, then rebalance only the training part: (trip_id, class, copies) per kept row."""
    if sampling_name not in ("oversampling", "undersampling"):
        raise ValueError("sampling must be 'oversampling' or 'undersampling'")
    train = split_rows(trip_table(spark, data_dir), seed).where(F.col("part") == "train")
    out = sampling.with_copies(train, TRIP_KEY, LABEL, seed, {"copies": sampling_name}, mode)
    return out.where(F.col("copies") >= 1).select(TRIP_KEY, LABEL, "copies")


def _coded(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _decision_rows(spark, data_dir)
    return encode.index_categories(rows, DECISION_COLUMNS)


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category codes of A1..A5 and class per trip id, by falling frequency."""
    return _coded(spark, data_dir).select(TRIP_KEY, *[f"{c}_index" for c in DECISION_COLUMNS])


def category_index_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value of every decision column with its code and row count."""
    counts = encode.category_counts(_decision_rows(spark, data_dir), DECISION_COLUMNS)
    return encode.category_index_map(counts).select("column_name", "label", "position", "n")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five attribute codes per trip id as one ordered array, plus the label code."""
    coded = _coded(spark, data_dir)
    packed = encode.assemble_features(coded, [f"{c}_index" for c in ATTRIBUTES])
    return packed.select(TRIP_KEY, "features", "class_index")


def encode_unseen_keep(spark: SparkSession, data_dir: str, cut: str = "2026-03-22 00:00:00") -> DataFrame:
    """Codes learned before the cut time applied to later trips; unseen values get code k."""
    trips = read_trips(spark, data_dir)
    rows = prepare.trip_decision_rows(trips, extra=("tpep_pickup_datetime",))
    cut_ts = F.to_timestamp_ntz(F.lit(cut))
    earlier = rows.where(F.col("tpep_pickup_datetime") < cut_ts)
    later = rows.where(F.col("tpep_pickup_datetime") >= cut_ts)
    coded = encode.index_categories(later, ATTRIBUTES, encode.learn_codes(earlier, ATTRIBUTES))
    return coded.select(TRIP_KEY, *[f"{c}_index" for c in ATTRIBUTES])

