"""Queries that train a model, save it and run inference."""

from pyspark.sql import DataFrame, SparkSession

from halfwave.learning import autoencoder
from halfwave.learning.factors import fit_factors
from halfwave.learning.network import fit_network
from halfwave.learning.random_features import fit_classifier, fit_regression
from halfwave.learning.store import save_model
from halfwave.plans.defaults import EMBEDDING_DIM, EXAMPLE_DIM, SEED
from halfwave.session import new_run_folder
from halfwave.sinks.publish import publish
from halfwave.sources.tables import read_table


def random_feature_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a regression on random ReLU features of ``labeled_vectors``, and score every example."""
    examples = read_table(spark, sf_dir, "labeled_vectors")
    model = fit_regression(examples, EXAMPLE_DIM, seed=SEED)
    save_model(spark, model, new_run_folder(spark, "feature-regression"))
    return model.predict(examples).select("example_id", "held_out", "predicted")


def random_feature_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify ``labeled_vectors`` with a linear model on random ReLU features."""
    examples = read_table(spark, sf_dir, "labeled_vectors")
    model = fit_classifier(examples, EXAMPLE_DIM, seed=SEED)
    save_model(spark, model, new_run_folder(spark, "feature-classifier"))
    return model.predict(examples).select(
        "example_id", "held_out", "usable", "predicted"
    )


def relu_network_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a ReLU network, and return each example's predicted class and its probability."""
    examples = read_table(spark, sf_dir, "labeled_vectors")
    model = fit_network(examples, EXAMPLE_DIM, seed=SEED)
    save_model(spark, model, new_run_folder(spark, "network"))
    predictions = model.predict(examples)
    return predictions.select(
        "example_id", "held_out", "usable", "predicted", "confidence"
    )


def rectified_nonnegative_factors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Factorize rectified ``embeddings`` into eight non-negative components; write coefficients."""
    vectors = read_table(spark, sf_dir, "embeddings")
    factors = fit_factors(vectors, EMBEDDING_DIM, n_components=8)
    publish(
        factors.predict(vectors).select("vec_id", "mix"), new_run_folder(spark, "mixes")
    )
    return factors.loadings(spark)


def relu_sparse_autoencoder(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Learn a sparse dictionary for each layer, and report its reconstruction quality."""
    result = autoencoder.learn_dictionaries(
        read_table(spark, sf_dir, "layer_vectors"),
        read_table(spark, sf_dir, "layers"),
        new_run_folder(spark, "autoencoder"),
    )
    return autoencoder.summarize(result)
