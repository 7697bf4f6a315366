"""Feature selection and reduction methods behind one interface.

``SelectionInputs`` prepares a validated train/test pair once (label index, packed
features) and derives, on demand and persisted, the binned and standardized tables the
methods need.  ``rank(method, k)`` returns ``[(rank, feature index, score)]``; ``values_for``
gives the prepared values a method writes (bin ids, z-scores or raw values).

Selectors are fitted on the union of train and test rows, as the study protocol prescribes;
the test rows (and, except for PCA, their labels) therefore inform the choice.
"""

from __future__ import annotations

from pyspark.ml.feature import PCA, PCAModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featsieve.functions.arrays import pick
from featsieve.operators import information, prepare
from featsieve.operators.prepare import LabelIndex
from featsieve.operators.relieff import relieff_ranking, relieff_weights
from featsieve.session import persist
from featsieve.sources.feature_tables import FeatureTables

GREEDY = information.GREEDY_METHODS
RANKING_METHODS = ("chisq", *GREEDY, "relieff", "relieff_discrete")
ALL_METHODS = (*RANKING_METHODS, "pca")

# what each method writes: bin ids, z-scores or principal components
WRITTEN_VALUES = {"chisq": "zscore", "relieff": "zscore", "relieff_discrete": "bins", "pca": "components",
                  **{m: "bins" for m in GREEDY}}


def check_method(method: str) -> str:
    if method not in ALL_METHODS:
        raise ValueError(f"unknown selection method {method!r}; expected one of {ALL_METHODS}")
    return method


class SelectionInputs:
    """Prepared tables shared by all selection methods on one train/test pair."""

    def __init__(self, tables: FeatureTables, num_bins: int = 10, exact_bins: bool = True):
        self.tables = tables
        self.layout = tables.layout
        self.width = tables.layout.num_features
        self.id_col = tables.layout.id_col
        self.num_bins = num_bins
        self.exact_bins = exact_bins
        self._base = None
        self._index = None
        self._binned = None
        self._cuts = None
        self._zscores = None
        self._relevance = None
        self._cache = None
        self._rankings: dict[tuple[str, int], list[tuple[int, int, float]]] = {}

    @property
    def base(self) -> DataFrame:
        """``split, id, label, label_index, features`` of valid rows, persisted."""
        if self._base is None:
            self._index = LabelIndex.fit(self.tables.split("train"))
            self._base = persist(self._index.apply(self.tables.valid))
        return self._base

    @property
    def index(self) -> LabelIndex:
        _ = self.base
        return self._index

    @property
    def cuts(self) -> list[list[float]]:
        if self._cuts is None:
            train = self.base.where(F.col("split") == "train").select("features")
            if self.exact_bins:
                self._cuts = prepare.exact_cuts(train, self.num_bins, width=self.width)
            else:
                self._cuts = prepare.approx_cuts(train, self.num_bins, width=self.width)
        return self._cuts

    @property
    def binned(self) -> DataFrame:
        """``split, id, label, label_index, bins`` persisted (read once per greedy round)."""
        if self._binned is None:
            self._binned = persist(prepare.discretize(self.base, self.cuts)
                                   .select("split", self.id_col, "label", "label_index", "bins"))
        return self._binned

    @property
    def zscores(self) -> DataFrame:
        if self._zscores is None:
            means, stds = prepare.feature_moments(self.base.where(F.col("split") == "train"))
            self._zscores = prepare.standardize(self.base, means, stds)
        return self._zscores

    @property
    def relevance(self) -> information.Relevance:
        if self._relevance is None:
            self._relevance = information.relevance(self.binned, width=self.width)
        return self._relevance

    def pair_cache(self) -> information.PairCache:
        if self._cache is None:
            self._cache = information.PairCache(self.binned, self.relevance)
        return self._cache

    # ------------------------------------------------------------------ rankings

    def rank(self, method: str, k: int) -> list[tuple[int, int, float]]:
        check_method(method)
        key = (method, k)
        if key in self._rankings:
            return self._rankings[key]
        if method == "pca":
            raise ValueError("pca projects rows; it has no feature ranking")
        if method == "chisq":
            ranked = information.chi_square_ranking(information.chi_square(self.binned, width=self.width))
            out = [(rank, j, stat) for (j, stat, dof, p, rank) in ranked][:k]
        elif method in GREEDY:
            out = self.rank_greedy([method], k)[method]
        else:
            out = relieff_ranking(self.relieff_weights(method == "relieff_discrete"))[:k]
        self._rankings[key] = out
        return out

    def rank_greedy(self, methods: list[str], k: int) -> dict[str, list[tuple[int, int, float]]]:
        todo = [m for m in methods if (m, k) not in self._rankings]
        if todo:
            res = information.greedy_select(self.binned, todo, k, rel=self.relevance, cache=self.pair_cache())
            for m, v in res.items():
                self._rankings[(m, k)] = v
        return {m: self._rankings[(m, k)] for m in methods}

    def relieff_weights(self, discrete: bool) -> list[float]:
        key = ("relieff_weights", 1 if discrete else 0)
        if key not in self._rankings:
            if discrete:
                w = relieff_weights(self.binned, col="bins", discrete=True, id_col=self.id_col, width=self.width)
            else:
                w = relieff_weights(self.base, col="features", discrete=False, id_col=self.id_col, width=self.width)
            self._rankings[key] = w
        return self._rankings[key]

    # ------------------------------------------------------------------ projections

    def pca(self, k: int) -> PCAModel:
        """Principal axes of the sample covariance over both splits (MLlib's distributed Gramian)."""
        key = ("pca", k)
        if key not in self._rankings:
            vec = self.base.select(array_to_vector("features").alias("vec"))
            self._rankings[key] = PCA(k=min(k, self.width), inputCol="vec", outputCol="pcs").fit(vec)
        return self._rankings[key]

    def values_for(self, method: str) -> DataFrame:
        """``split, id, label_index, values`` holding what ``method`` writes."""
        kind = WRITTEN_VALUES[check_method(method)]
        if kind == "bins":
            return self.binned.select("split", self.id_col, "label_index", F.col("bins").cast("array<double>").alias("values"))
        if kind == "zscore":
            return self.zscores.select("split", self.id_col, "label_index", F.col("features").alias("values"))
        return self.base.select("split", self.id_col, "label_index", F.col("features").alias("values"))

    def reduced(self, method: str, k: int) -> tuple[DataFrame, list[tuple[int, int, float]]]:
        """``split, id, label_index, selected`` (kept features in ascending index order) and the ranking."""
        if method == "pca":
            if self.base.isEmpty():
                width = min(k, self.width)
                return self.base.select("split", self.id_col, "label_index",
                                        F.expr(f"array_repeat(CAST(NULL AS DOUBLE), {width})").alias("selected")), []
            model = self.pca(k)
            out = (model.transform(self.base.withColumn("vec", array_to_vector("features")))
                        .select("split", self.id_col, "label_index", vector_to_array("pcs").alias("selected")))
            return out, []
        ranking = self.rank(method, k)
        keep = sorted(j for _, j, _ in ranking)
        vals = self.values_for(method)
        sel = pick("values", keep)
        return vals.select("split", self.id_col, "label_index", sel.alias("selected")), ranking

    def release(self) -> None:
        for df in (self._binned, self._base):
            if df is not None:
                df.unpersist()
