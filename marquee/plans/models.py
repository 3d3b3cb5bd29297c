"""Learned models over the catalogue, trained and scored with Spark ML.

Each job trains on films whose movie_id is not divisible by 5 and scores
the held-out rest, so quality can be measured on films the model never saw.
Features come from the catalogue's own columns: budget, runtime, release
timing, original language and genres (multi-hot), or the overview text.
Training is distributed (Spark ML aggregates gradients and tree statistics
across partitions); nothing is collected to the driver but model weights.
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (CountVectorizer, HashingTF, IDF, StandardScaler, StopWordsRemover,
                                StringIndexer, OneHotEncoder, RegexTokenizer, VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.json_lists import parse_list
from marquee.operators.joins import lookup_join
from marquee.operators.ranking import positions
from marquee.plans.catalog import Catalog
from marquee.schemas import GENRE_ELEMENT
from marquee.sources.scratch import StagedTables

HOLD_OUT = 5
#: Genre models trained side by side; each keeps the training features in memory or on disk while it learns.
MODELS_AT_ONCE = 4


def held_out(col: str = "movie_id"):
    return F.col(col) % HOLD_OUT == 0


def _films(cat: Catalog) -> DataFrame:
    """One row per film with its genre names as an array."""
    films = cat.movies.dropDuplicates(["movie_id"])
    ids = F.array_distinct(F.transform(parse_list("genres_raw", GENRE_ELEMENT, "genres_raw"),
                                       lambda e: e["id"].cast("int")))
    names = lookup_join(films.select("movie_id", F.explode(ids).alias("genre_id")), cat.genres,
                        "genre_id").groupBy("movie_id").agg(F.collect_set("genre_name").alias("genre_names"))
    return films.join(names, "movie_id", "left").withColumn(
        "genre_names", F.coalesce("genre_names", F.array().cast("array<string>")))


def _tabular(films: DataFrame) -> DataFrame:
    return films.select(
        "*",
        F.log1p(F.greatest(F.col("budget"), F.lit(0)).cast("double")).alias("f_budget"),
        F.coalesce(F.col("runtime").cast("double"), F.lit(0.0)).alias("f_runtime"),
        F.coalesce(F.year("release_date").cast("double"), F.lit(2000.0)).alias("f_year"),
        F.coalesce(F.month("release_date").cast("double"), F.lit(6.0)).alias("f_month"),
        F.coalesce(F.lower("original_language"), F.lit("unknown")).alias("f_language"))


def _tabular_stages(extra: list[str] | None = None):
    return [
        StringIndexer(inputCol="f_language", outputCol="f_language_ix", handleInvalid="keep"),
        OneHotEncoder(inputCol="f_language_ix", outputCol="f_language_vec", handleInvalid="keep"),
        CountVectorizer(inputCol="genre_names", outputCol="f_genres", binary=True, minDF=1.0),
        VectorAssembler(inputCols=["f_budget", "f_runtime", "f_year", "f_month", "f_language_vec",
                                   "f_genres", *(extra or [])], outputCol="features"),
    ]


def revenue_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted box-office revenue of held-out films (linear model of ln revenue)."""
    cat = Catalog.read(spark, folder, with_credits=False)
    films = _tabular(_films(cat).where((F.col("budget") > 0) & (F.col("revenue") > 0)
                                       & F.col("release_date").isNotNull()))
    films = films.withColumn("label", F.log(F.col("revenue").cast("double")))
    model = Pipeline(stages=_tabular_stages() + [
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.05, elasticNetParam=0.0)
    ]).fit(films.where(~held_out()))
    return model.transform(films.where(held_out())).select(
        "movie_id", F.exp("prediction").alias("predicted_revenue"))


def great_film_classifier(spark: SparkSession, folder: str, votes_over: int = 200) -> DataFrame:
    """Score in [0, 1], higher for held-out well-voted films likelier to land in the top rating decile.

    The model learns where each film stands in the rating order, from 0 to 1.  All
    films say something about that, while a yes or no on the top decile would leave a
    small catalogue with too few positive examples.
    """
    cat = Catalog.read(spark, folder, with_credits=False)
    films = _films(cat).where((F.col("vote_count") > votes_over) & (F.col("budget") > 0)
                              & (F.col("runtime") > 0))
    data = _tabular(positions(films, "vote_average", "movie_id").withColumn("label", F.col("position") / F.col("n")))
    model = Pipeline(stages=_tabular_stages() + [
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.01)
    ]).fit(data.where(~held_out()))
    return model.transform(data.where(held_out())).select(
        "movie_id", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "prediction")).alias("score"))


def genre_from_overview(spark: SparkSession, folder: str, threshold: float = 0.4) -> DataFrame:
    """Genres predicted for held-out films from their overview text alone.

    TF-IDF features feed one logistic regression per genre; a film gets every
    genre scoring above ``threshold``, and at least its best-scoring genre.
    The features are stored once for all models, and one pass over the
    held-out films applies every model.
    """
    cat = Catalog.read(spark, folder, with_credits=False)
    tables = StagedTables(spark, "genre-tagging")
    films = tables.write(_films(cat).where((F.length(F.trim("overview")) > 0) & (F.size("genre_names") > 0))
                         .select("movie_id", "overview", "genre_names"), "films")
    text = Pipeline(stages=[
        RegexTokenizer(inputCol="overview", outputCol="words", pattern="\\W+", minTokenLength=2),
        StopWordsRemover(inputCol="words", outputCol="terms"),
        HashingTF(inputCol="terms", outputCol="tf", numFeatures=1 << 16),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
    ]).fit(films.where(~held_out()))
    featured = tables.write(text.transform(films).select("movie_id", "genre_names", "features"), "features")
    train, scored = featured.where(~held_out()), featured.where(held_out())
    genres = [r.genre_name for r in train.select(F.explode("genre_names").alias("genre_name")).distinct()
              .orderBy("genre_name").collect()]

    def learn(genre: str):
        labelled = train.select("features", F.array_contains("genre_names", genre).cast("double").alias("label"))
        return tables.reread(LogisticRegression(maxIter=25, regParam=0.01).fit(labelled))

    with ThreadPool(MODELS_AT_ONCE) as pool:
        models = pool.map(inheritable_thread_target(spark)(learn), genres)
    for i, model in enumerate(models):
        model.setProbabilityCol(f"p{i}").setRawPredictionCol("").setPredictionCol("")
        scored = model.transform(scored).withColumn(f"p{i}", vector_to_array(f"p{i}")[1])
    chances = F.array(*[F.struct(F.lit(genre).alias("genre_name"), F.col(f"p{i}").alias("p"))
                        for i, genre in enumerate(genres)]).cast("array<struct<genre_name:string,p:double>>")
    picked = (scored.select("movie_id", chances.alias("chances"))
              .withColumn("best", F.array_max(F.transform("chances", lambda c: c["p"])))
              .select("movie_id", "best", F.inline("chances"))
              .where((F.col("p") >= threshold) | (F.col("p") == F.col("best"))))
    result = tables.write(picked.select("movie_id", "genre_name"), "predicted")
    tables.drop("films")
    tables.drop("features")
    return result


def movie_segments_kmeans(spark: SparkSession, folder: str, k: int = 8) -> DataFrame:
    """Segment of every film (k-means on scaled budget, revenue, runtime, rating and genres)."""
    cat = Catalog.read(spark, folder, with_credits=False)
    films = _films(cat).select(
        "movie_id", "genre_names",
        F.log1p(F.greatest(F.coalesce("budget", F.lit(0)), F.lit(0)).cast("double")).alias("s_budget"),
        F.log1p(F.greatest(F.coalesce("revenue", F.lit(0)), F.lit(0)).cast("double")).alias("s_revenue"),
        F.coalesce(F.col("runtime").cast("double"), F.lit(0.0)).alias("s_runtime"),
        F.coalesce(F.col("vote_average").cast("double"), F.lit(0.0)).alias("s_rating"))
    model = Pipeline(stages=[
        CountVectorizer(inputCol="genre_names", outputCol="s_genres", binary=True),
        VectorAssembler(inputCols=["s_budget", "s_revenue", "s_runtime", "s_rating", "s_genres"],
                        outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=False, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=7),
    ]).fit(films)
    return model.transform(films).select("movie_id", F.col("segment").cast("int").alias("segment"))
