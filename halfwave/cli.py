"""Sample standard normal vectors and apply ReLU to vector tables on Apache Spark."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from halfwave import files
from halfwave.jobs.draw import process_requests
from halfwave.jobs.load import load_validated, load_json
from halfwave.jobs.prune import prune_units
from halfwave.jobs.quantize import store_quantized
from halfwave.jobs.standardize import store_standardized
from halfwave.jobs.unusual import detect_outliers
from halfwave.jobs.upsert import upsert_by_arrival
from halfwave.learning import autoencoder, factors, network, random_features
from halfwave.learning.store import load_model, save_model
from halfwave.plans import activations, draws, features, loads, models, rectify, streams
from halfwave.session import build_session
from halfwave.sinks.publish import is_published, publish
from halfwave.sources.gaussian import rectified_gaussian_vectors
from halfwave.sources.tables import read_stream
from halfwave.streaming.rectify import start_rectifying
from halfwave.streaming.requests import start_serving
from halfwave.streaming.silent_units import start_unit_tracking
from halfwave.streaming.sparsity import start_hourly_sparsity

_MODELS = {
    "regression": (random_features.fit_regression, random_features.FeatureRegression),
    "classifier": (random_features.fit_classifier, random_features.FeatureClassifier),
    "network": (network.fit_network, network.ReluNetwork),
    "factors": (factors.fit_factors, factors.Factors),
}
_PATH_HELP = {
    "vectors": "Parquet table of vectors",
    "layers": "Parquet table of layers",
    "gradients": "Parquet table of gradients",
    "requests": "Parquet table of draw requests",
    "lines": "folder of UTF-8 text files with one JSON object per line",
    "model": "folder of the saved model",
    "output": "folder for the results",
}
_OPTIONAL_OUTPUT_HELP = (
    "new Parquet table to write; without it, the first rows are printed"
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.run(build_session(f"halfwave {args.command}", dict(args.conf)), args)
    except (ValueError, FileExistsError) as exc:
        parser.exit(1, f"halfwave {args.command}: {exc}\n")


def _draw(spark: SparkSession, args: Namespace) -> None:
    """Sample a standard normal matrix and apply ReLU."""
    matrix = rectified_gaussian_vectors(
        spark, args.rows, args.dim, args.seed, portable=args.portable
    )
    _write_or_show(matrix, args.output)


def _serve_requests(spark: SparkSession, args: Namespace) -> None:
    """Write a rectified normal matrix for each valid request, and quarantine invalid requests."""
    process_requests(spark.read.parquet(args.requests), args.output)


def _load(spark: SparkSession, args: Namespace) -> None:
    """Validate vectors against their layer, rectify and load valid ones, quarantine the rest."""
    load_validated(
        spark.read.parquet(args.vectors), spark.read.parquet(args.layers), args.output
    )


def _load_json(spark: SparkSession, args: Namespace) -> None:
    """Load and rectify vectors from JSON Lines files, and quarantine malformed lines."""
    load_json(spark, args.lines, args.output)


def _quantize(spark: SparkSession, args: Namespace) -> None:
    """Quantize rectified vectors to 8 bits and write them with each layer's range."""
    store_quantized(*map(spark.read.parquet, (args.vectors, args.layers)), args.output)


def _prune(spark: SparkSession, args: Namespace) -> None:
    """Prune units with low gradient-based importance and write the rectified vectors."""
    prune_units(
        *map(spark.read.parquet, (args.vectors, args.gradients, args.layers)),
        args.output,
    )


def _standardize(spark: SparkSession, args: Namespace) -> None:
    """Write each unit's mean and variance, and the standardized, rectified vectors."""
    store_standardized(
        *map(spark.read.parquet, (args.vectors, args.layers)), args.output
    )


def _screen(spark: SparkSession, args: Namespace) -> None:
    """Compute each rectified vector's anomaly score within its layer, and separate outliers."""
    detect_outliers(*map(spark.read.parquet, (args.vectors, args.layers)), args.output)


def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert new records into a table of rectified vectors, keeping each one's highest revision."""
    period = timedelta(hours=args.hours)
    upsert_by_arrival(
        spark.read.parquet(args.vectors), args.output, period, args.compact
    )


def _stream_rectify(spark: SparkSession, args: Namespace) -> None:
    """Apply ReLU to vectors from a file stream."""
    vectors = read_stream(spark, args.vectors, "layer_vectors")
    start_rectifying(vectors, args.output, args.interval).awaitTermination()


def _stream_requests(spark: SparkSession, args: Namespace) -> None:
    """Process each draw request from a file stream once, and record receipts."""
    requests = read_stream(spark, args.requests, "draw_requests")
    start_serving(requests, args.output, args.interval).awaitTermination()


def _stream_sparsity(spark: SparkSession, args: Namespace) -> None:
    """Track the zero count and maximum value per layer and hour."""
    vectors = read_stream(spark, args.vectors, "layer_vectors")
    start_hourly_sparsity(vectors, args.output, args.interval).awaitTermination()


def _stream_units(spark: SparkSession, args: Namespace) -> None:
    """Track when each unit was last seen and last active."""
    vectors = read_stream(spark, args.vectors, "layer_vectors")
    layers = spark.read.parquet(args.layers)
    start_unit_tracking(vectors, layers, args.output, args.interval).awaitTermination()


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train a model and save it."""
    files.require_path_absent(spark, args.model)
    fit, _ = _MODELS[args.kind]
    save_model(spark, fit(spark.read.parquet(args.vectors), args.dim), args.model)


def _score(spark: SparkSession, args: Namespace) -> None:
    """Apply a saved model to vectors."""
    _, model_type = _MODELS[args.kind]
    model = load_model(spark, model_type, args.model)
    _write_or_show(model.predict(spark.read.parquet(args.vectors)), args.output)


def _learn_dictionaries(spark: SparkSession, args: Namespace) -> None:
    """Learn and write a sparse dictionary per layer, each vector's sparse code, and a summary."""
    vectors = spark.read.parquet(args.vectors)
    layers = spark.read.parquet(args.layers)
    result = autoencoder.learn_dictionaries(vectors, layers, args.output)
    summary_path = f"{args.output}/summary"
    if not is_published(spark, summary_path):
        publish(autoencoder.summarize(result), summary_path)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query over a directory of tables."""
    _write_or_show(args.query(spark, args.tables), args.output)


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        publish(rows, output)
    else:
        rows.show(truncate=100)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="halfwave", description=__doc__)
    parser.add_argument(
        "--conf",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help="for Spark",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, *path_options: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in path_options:
            subparser.add_argument(
                f"--{option}", required=True, help=_PATH_HELP[option]
            )
        return subparser

    draw = add_command("draw", _draw)
    draw.add_argument("--rows", type=int, default=2, help="number of rows (default: 2)")
    draw.add_argument("--dim", type=int, default=3, help="values per row (default: 3)")
    draw.add_argument("--seed", type=int, help="makes the draw repeatable")
    draw.add_argument(
        "--portable", action="store_true", help="use the slower MD5 formula"
    )
    draw.add_argument("--output", help=_OPTIONAL_OUTPUT_HELP)

    add_command("serve-requests", _serve_requests, "requests", "output")
    add_command("load", _load, "vectors", "layers", "output")
    add_command("load-json", _load_json, "lines", "output")
    add_command("quantize", _quantize, "vectors", "layers", "output")
    add_command("prune", _prune, "vectors", "gradients", "layers", "output")
    add_command("standardize", _standardize, "vectors", "layers", "output")
    add_command("screen", _screen, "vectors", "layers", "output")
    upsert = add_command("upsert", _upsert, "vectors", "output")
    upsert.add_argument(
        "--hours", type=float, default=24, help="length of a load (default: 24)"
    )
    upsert.add_argument(
        "--compact", action="store_true", help="leave the table as one folder"
    )

    for stream in (
        add_command("stream-rectify", _stream_rectify, "vectors", "output"),
        add_command("stream-requests", _stream_requests, "requests", "output"),
        add_command("stream-sparsity", _stream_sparsity, "vectors", "output"),
        add_command("stream-units", _stream_units, "vectors", "layers", "output"),
    ):
        stream.add_argument(
            "--interval", help="such as '1 minute'; without it, catch up and end"
        )

    train = add_command("train", _train, "vectors", "model")
    train.add_argument("kind", choices=_MODELS)
    train.add_argument(
        "--dim", type=int, required=True, help="length of a usable vector"
    )
    score = add_command("score", _score, "vectors", "model")
    score.add_argument("kind", choices=_MODELS)
    score.add_argument("--output", help=_OPTIONAL_OUTPUT_HELP)
    add_command(
        "learn-dictionaries", _learn_dictionaries, "vectors", "layers", "output"
    )

    _add_queries(add_command("query", _query))
    return parser


def _add_queries(parser: ArgumentParser) -> None:
    """Register each public function in the plan modules as a subcommand of the same name."""
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for module in (draws, rectify, loads, features, activations, streams, models):
        for name, query in inspect.getmembers(module, inspect.isfunction):
            if query.__module__ == module.__name__ and not name.startswith("_"):
                subparser = subparsers.add_parser(
                    name, help=query.__doc__, description=query.__doc__
                )
                subparser.set_defaults(query=query)
                subparser.add_argument(
                    "--tables", required=True, help="folder of NAME.parquet"
                )
                subparser.add_argument("--output", help=_OPTIONAL_OUTPUT_HELP)
