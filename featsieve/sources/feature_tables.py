"""Reading, validating and packing labelled feature tables.

A raw feature table has an id column, numbered feature columns (``f000`` .. ``f127`` or
``w000`` .. ``w099``) and an integer class label.  Columns are always resolved by name, so a
test table whose columns come in another order lines up with the train table.  The working
form produced here is ``(split, sample_id, label, features array<double>)``: one array column
keeps the plan narrow and whole-stage code generation intact however wide the table is.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featsieve.session import cut_lineage, max_broadcast_rows, persist

FEATURE_PATTERN = re.compile(r"^[fw](\d{3})$")


@dataclass(frozen=True)
class TableLayout:
    """Names and types of a labelled feature table."""

    id_col: str = "sample_id"
    feature_prefix: str = "f"
    num_features: int = 128
    label_col: str = "label"
    id_type: T.DataType = T.LongType()
    feature_type: T.DataType = T.DoubleType()
    names: tuple[str, ...] | None = None  # feature columns of a table that does not number them

    @property
    def feature_cols(self) -> list[str]:
        if self.names is not None:
            return list(self.names)
        return [f"{self.feature_prefix}{j:03d}" for j in range(self.num_features)]

    def schema(self) -> T.StructType:
        fields = [T.StructField(self.id_col, self.id_type, False)]
        fields += [T.StructField(c, self.feature_type, True) for c in self.feature_cols]
        fields.append(T.StructField(self.label_col, T.IntegerType(), True))
        return T.StructType(fields)


IMAGE_FEATURES = TableLayout()
VISUAL_WORDS = TableLayout(
    id_col="file_name", feature_prefix="w", num_features=100,
    id_type=T.StringType(), feature_type=T.IntegerType(),
)


def feature_columns(df: DataFrame) -> list[str]:
    """Numbered feature columns of a raw table, in index order (ids and labels excluded)."""
    found = [c for c in df.columns if FEATURE_PATTERN.match(c)]
    return sorted(found, key=lambda c: int(FEATURE_PATTERN.match(c).group(1)))


def read_table(spark: SparkSession, path: str, layout: TableLayout = IMAGE_FEATURES) -> DataFrame:
    """Read a raw feature table with an explicit schema; columns are matched by name."""
    return spark.read.schema(layout.schema()).parquet(path)


def pack_features(layout: TableLayout) -> Column:
    """The feature columns as one ``array<double>`` in index order (one parsed expression)."""
    quoted = [c.replace("`", "``") for c in layout.feature_cols]
    return F.expr("array(" + ", ".join(f"CAST(`{c}` AS DOUBLE)" for c in quoted) + ")")


def _any_null(col: Column) -> Column:
    return F.exists(col, lambda x: x.isNull())


def packed(df: DataFrame, layout: TableLayout = IMAGE_FEATURES) -> DataFrame:
    """Raw table to ``(id, label, features)``, one row per distinct id.

    Rows repeated with the same id are identical copies (an export block appended twice). Rows of
    Parquet files are told apart by their place there, so only ids and places are shuffled to find
    the repeats; the features stay where they are read. Other tables are shuffled by their id.
    """
    columns = [F.col(layout.id_col), F.col(layout.label_col).alias("label"), pack_features(layout).alias("features")]
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("place")
    try:
        placed = df.select(*columns, place)
    except AnalysisException:  # no place is known
        return df.select(*columns).dropDuplicates([layout.id_col])
    repeats = (df.select(F.col(layout.id_col).alias("repeated_id"), place).groupBy("repeated_id")
               .agg(F.min("place").alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n"))
    repeats = persist(repeats)
    found = repeats.count()
    if not found:
        return placed.drop("place")
    if found <= max_broadcast_rows(df.sparkSession):
        repeats = F.broadcast(cut_lineage(repeats))
    return (placed.join(repeats, F.col(layout.id_col).eqNullSafe(F.col("repeated_id")), "left")
            .where("kept IS NULL OR kept = place").select(layout.id_col, "label", "features"))


@dataclass
class FeatureTables:
    """Valid rows of both splits and the quarantined rest.

    ``valid``: ``split, <id>, label, features``; ``quarantine``: ``split, <id>, label, reason``
    with reason ``null_label``, ``null_feature`` or ``unseen_label``.
    """

    valid: DataFrame
    quarantine: DataFrame
    layout: TableLayout

    def split(self, name: str) -> DataFrame:
        return self.valid.where(F.col("split") == name)


def validate(train: DataFrame, test: DataFrame,
             layout: TableLayout = IMAGE_FEATURES) -> FeatureTables:
    """Dedupe, validate and quarantine a train/test pair of raw tables.

    A row is valid when its label and every feature are non-null; a test row is also
    invalid when its label never occurs among valid train rows (the label index could not
    map it).  The unseen-label check is a semi/anti join against the distinct train labels,
    a class-sized table that adaptive execution broadcasts once it has measured it.
    """
    return checked(packed(train, layout), packed(test, layout), layout)


def labelled_pair(train: DataFrame, test: DataFrame) -> FeatureTables:
    """Any labelled train/test pair: the last train column is the label, all others are features.

    Test columns are matched by name. Such tables have no id, so equal rows each count; rows are
    numbered as they are read, for the methods that tell samples apart.
    """
    *features, label = train.columns
    layout = TableLayout(num_features=len(features), label_col=label, names=tuple(features))

    def numbered(df: DataFrame) -> DataFrame:
        text = F.expr("CAST(`" + label.replace("`", "``") + "` AS STRING)")
        return df.select(F.monotonically_increasing_id().alias(layout.id_col), text.alias("label"),
                         pack_features(layout).alias("features"))

    return checked(numbered(train), numbered(test), layout)


def checked(train: DataFrame, test: DataFrame, layout: TableLayout) -> FeatureTables:
    """Split packed rows (``id, label, features``) into valid and quarantined ones."""
    def tagged(p: DataFrame, split: str) -> DataFrame:
        reason = (F.when(F.col("label").isNull(), F.lit("null_label"))
                   .when(_any_null(F.col("features")), F.lit("null_feature")))
        return p.select(F.lit(split).alias("split"), layout.id_col, "label", "features",
                        reason.alias("reason"))

    tr = tagged(train, "train")
    te = tagged(test, "test")
    train_valid = tr.where(F.col("reason").isNull()).drop("reason")
    train_labels = train_valid.select("label").distinct()
    te_ok = te.where(F.col("reason").isNull()).drop("reason")
    test_valid = te_ok.join(train_labels, "label", "left_semi")
    unseen = (te_ok.join(train_labels, "label", "left_anti")
                   .select("split", layout.id_col, "label", F.lit("unseen_label").alias("reason")))
    cols = ["split", layout.id_col, "label", "features"]
    valid = train_valid.select(*cols).unionByName(test_valid.select(*cols))
    quarantine = (tr.unionByName(te).where(F.col("reason").isNotNull())
                    .select("split", layout.id_col, "label", "reason")
                    .unionByName(unseen))
    return FeatureTables(valid=valid, quarantine=quarantine, layout=layout)


def load(spark: SparkSession, train_path: str, test_path: str,
         layout: TableLayout = IMAGE_FEATURES) -> FeatureTables:
    """Read a train/test pair by path with explicit schemas, then :func:`validate` it."""
    return validate(read_table(spark, train_path, layout), read_table(spark, test_path, layout), layout)


def load_dir(spark: SparkSession, data_dir: str) -> FeatureTables:
    """The image-feature pair ``feature_train`` / ``feature_test`` of a data folder."""
    return load(spark, f"{data_dir}/feature_train.parquet", f"{data_dir}/feature_test.parquet")


def load_visual_words(spark: SparkSession, data_dir: str) -> FeatureTables:
    """The visual-word pair ``bow_train`` / ``bow_val`` of a data folder, ids are file names."""
    return load(spark, f"{data_dir}/bow_train.parquet", f"{data_dir}/bow_val.parquet",
                layout=VISUAL_WORDS)


def selected_table_schema(k: int) -> T.StructType:
    """Schema of a written selected table: ``f0 .. f{k-1}`` features and ``f{k}`` label index."""
    return T.StructType([T.StructField(f"f{i}", T.DoubleType(), True) for i in range(k + 1)])


def from_selected(df: DataFrame, split: str) -> DataFrame:
    """A selected table (``f0..f{k-1}``, label index ``f{k}``) in the working form.

    The label column is already a class index and is used as it is.
    """
    cols = [c for c in df.columns if re.fullmatch(r"f\d+", c)]
    cols = sorted(cols, key=lambda c: int(c[1:]))
    *feats, label = cols
    return df.select(F.lit(split).alias("split"), F.col(label).cast("double").alias("label_index"),
                     F.expr("array(" + ", ".join(f"CAST(`{c}` AS DOUBLE)" for c in feats) + ")").alias("features"))
