"""The command line. Every command works on one project folder and prints JSON lines."""

from __future__ import annotations

import sys
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, struct, to_json

from topicshelf import defaults, files
from topicshelf.errors import MissingDataError, TopicShelfError
from topicshelf.execution import create_local_df
from topicshelf.operators import paging, reports, search
from topicshelf.operators.cleaning import clean_corpus
from topicshelf.operators.features import FeatureSettings
from topicshelf.operators.kmeans import SEED_AT_RANDOM, SEED_BY_DISTANCE, KMeansSettings
from topicshelf.operators.neighbours import NeighbourSettings
from topicshelf.operators.scoring import SWEEP_SETTINGS
from topicshelf.operators.search_index import extract_index_constraints
from topicshelf.operators.selection import CollectRequest
from topicshelf.plans import cluster, explore, filing, ingest, refresh, retention, serve
from topicshelf.plans.cluster import ClusterSettings
from topicshelf.plans.project import Project
from topicshelf.scratch import scratch_scope
from topicshelf.session import build_session
from topicshelf.sources import raw_files, schemas
from topicshelf.sources.corpus import read_papers, write_table
from topicshelf.sources.csv_files import parse_paper_records
from topicshelf.sources.csv_splits import read_csv_records
from topicshelf.sources.models import load_topic_model
from topicshelf.sources.runs import read_runs
from topicshelf.sources.tables import TableReader
from topicshelf.streaming.assignment import AssignClustersJob, ClusterDriftJob
from topicshelf.streaming.centres import UpdateCentroidsJob
from topicshelf.streaming.corpus import CleanCorpusJob
from topicshelf.streaming.counts import CategoryCountsJob
from topicshelf.streaming.feed_job import FeedJob
from topicshelf.streaming.selection import NewestPerCategoryJob

STREAM_JOBS = ("corpus", "counts", "newest", "assign", "drift", "centres")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    spark = spark or build_session(options.master)
    project = Project(options.project, options.corpus)
    try:
        with scratch_scope(spark):
            _print_rows(options.command(spark, project, options))
    except TopicShelfError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _run(spark: SparkSession, project: Project, options: Namespace) -> DataFrame:
    lookup_reader = TableReader(spark, options.lists) if options.lists else None
    request, allowed_categories = _build_request(lookup_reader, options)
    settings = _build_cluster_settings(lookup_reader, options)
    feed_df = _read_feed(spark, options.feed) if options.feed else None
    taxonomy_df = lookup_reader.read("taxonomy") if lookup_reader else None
    stages = [options.only] if options.only else cluster.STAGES
    run = cluster.run_project(
        spark,
        project,
        feed_df,
        request,
        settings,
        allowed_categories,
        taxonomy_df,
        stages,
    )
    if run is None:
        return _describe_corpus(spark, project)
    return run.profiles.select("cluster", "name", "size", "percentage").orderBy(
        "cluster"
    )


def _run_clean(spark: SparkSession, project: Project, options: Namespace) -> DataFrame:
    papers_df = read_papers(spark, options.papers, required=("title", "summary"))
    write_table(
        clean_corpus(paging.with_seq(papers_df)), project.corpus, options.format
    )
    return _describe_corpus(spark, project)


def _run_import(spark: SparkSession, project: Project, options: Namespace) -> DataFrame:
    dumps_df = raw_files.read_dumps(spark, options.folder)
    csv_records_df = read_csv_records(spark, options.folder, "*.csv")
    ingest.import_papers(dumps_df, parse_paper_records(csv_records_df), project)
    return _describe_corpus(spark, project)


def _run_refresh(
    spark: SparkSession, project: Project, options: Namespace
) -> DataFrame:
    taxonomy_df = (
        TableReader(spark, options.lists).read("taxonomy") if options.lists else None
    )
    kmeans_settings = KMeansSettings(max_iterations=options.max_iterations)
    settings = ClusterSettings(kmeans=kmeans_settings, file_format=options.format)
    refresh.refresh_clusters(spark, project, options.key, settings, taxonomy_df)
    return spark.read.parquet(project.results(spark).moves).orderBy(
        "previous_cluster", "cluster"
    )


def _run_file(spark: SparkSession, project: Project, options: Namespace) -> DataFrame:
    classified_df = filing.classify_entries(_read_feed(spark, options.feed), project)
    counts_df = classified_df.groupBy("cluster", "cluster_name").agg(
        count("*").alias("filed")
    )
    return counts_df.orderBy("cluster")


def _run_browse(spark: SparkSession, project: Project, options: Namespace) -> DataFrame:
    facet_condition = search.Facets(
        options.cluster, options.name, options.category
    ).condition()
    condition = (
        facet_condition
        & search.matches_pattern(options.search)
        & search.matches_term(options.term)
    )
    results = project.results(spark)
    constraints = extract_index_constraints(options.search, options.term)
    page_df = serve.browse_results(
        spark, results, condition, options.page, options.per_page, constraints
    )
    return page_df.orderBy("position")


def _run_index(spark: SparkSession, project: Project, _: Namespace) -> DataFrame:
    return _get_folder_sizes(spark, [serve.index_results(spark, project).search_index])


def _run_relate(spark: SparkSession, project: Project, options: Namespace) -> DataFrame:
    settings = NeighbourSettings(options.picks, options.quality, options.block_size)
    neighbours = explore.add_related_papers(spark, project, settings)
    metrics = {
        "picks": neighbours.picks.count(),
        "quality": neighbours.quality,
        "orders": neighbours.orders,
    }
    return create_local_df(spark, [metrics], "picks long, quality double, orders long")


def _list_related_papers(
    spark: SparkSession, project: Project, options: Namespace
) -> DataFrame:
    return explore.get_related_papers(
        spark, project.results(spark), options.id
    ).orderBy("rank")


def _run_map(spark: SparkSession, project: Project, _: Namespace) -> DataFrame:
    return explore.add_topic_map(spark, project).markers.orderBy("cluster")


def _run_report(spark: SparkSession, project: Project, _: Namespace) -> DataFrame:
    profiles_df = spark.read.parquet(project.results(spark).profiles)
    return reports.cluster_report(profiles_df).orderBy("cluster")


def _run_stats(spark: SparkSession, project: Project, _: Namespace) -> DataFrame:
    export_path = next((results.export for results in project.published(spark)), None)
    return serve.compute_project_stats(spark, export_path, project.corpus)


def _list_droppable_folders(
    spark: SparkSession, project: Project, _: Namespace
) -> DataFrame:
    return _get_folder_sizes(spark, retention.find_obsolete_folders(spark, project))


def _get_folder_sizes(spark: SparkSession, folders: Iterable[str]) -> DataFrame:
    rows = (
        {"folder": folder, "bytes": files.size(spark, folder)} for folder in folders
    )
    return create_local_df(spark, rows, "folder string, bytes long")


def _list_runs(spark: SparkSession, project: Project, _: Namespace) -> DataFrame:
    return read_runs(spark, project.runs).orderBy("updated_at")


def _run_stream(spark: SparkSession, project: Project, options: Namespace) -> DataFrame:
    folder = files.join(project.streams, options.job)
    lookup_reader = TableReader(spark, options.lists) if options.lists else None
    job = {
        "corpus": lambda: CleanCorpusJob(spark, folder),
        "counts": lambda: CategoryCountsJob(spark, folder),
        "newest": lambda: NewestPerCategoryJob(
            spark, folder, *_build_request(lookup_reader, options)
        ),
        "assign": lambda: AssignClustersJob(
            spark, folder, project.results(spark).model
        ),
        "drift": lambda: ClusterDriftJob(spark, folder, project.results(spark).model),
        "centres": lambda: _build_centres_job(spark, project, folder, options.decay),
    }[options.job]()
    job.start(options.landing, options.interval).awaitTermination()
    return job.result().agg(count("*").alias("stored_rows"))


def _build_request(
    lookup_reader: TableReader | None, options: Namespace
) -> tuple[CollectRequest, Sequence[str]]:
    """Return the collection request built from the CLI options and the allowed primary categories."""
    default_categories = (
        lookup_reader.default_categories()
        if lookup_reader
        else defaults.REQUESTED_CATEGORIES
    )
    allowed_categories = (
        lookup_reader.allowed_categories()
        if lookup_reader
        else defaults.ALLOWED_CATEGORIES
    )
    categories = options.categories or default_categories
    return (
        CollectRequest(categories, options.max_results, options.primary_mode),
        allowed_categories,
    )


def _build_cluster_settings(
    lookup_reader: TableReader | None, options: Namespace
) -> ClusterSettings:
    stop_words = lookup_reader.stop_words() if lookup_reader else defaults.STOP_WORDS
    seeding = SEED_AT_RANDOM if options.unit_length else SEED_BY_DISTANCE
    kmeans_settings = KMeansSettings(
        options.k,
        options.seed,
        options.max_iterations,
        seeding=seeding,
        min_partitions=options.min_partitions,
    )
    feature_settings = FeatureSettings(
        stop_words,
        options.num_features,
        options.min_doc_freq,
        options.unit_length,
        tuple(options.text_columns),
    )
    return ClusterSettings(
        features=feature_settings,
        kmeans=kmeans_settings,
        k_range=tuple(options.k_range) if options.k_range else None,
        sweep=replace(kmeans_settings, seed=SWEEP_SETTINGS.seed),
        top_words=options.top_words,
        file_format=options.format,
    )


def _build_centres_job(
    spark: SparkSession, project: Project, folder: str, decay: float
) -> FeedJob:
    job = UpdateCentroidsJob(spark, folder, project.results(spark).model, decay)
    features_df = job.features.transform(read_papers(spark, project.corpus))
    job.start_from(load_topic_model(spark, job.model_path).centres, features_df)
    return job


def _read_feed(spark: SparkSession, path: str) -> DataFrame:
    if not files.exists(spark, path):
        raise MissingDataError(f"no feed is stored at {path}")
    return spark.read.schema(schemas.FEED_ENTRIES_SCHEMA).parquet(path)


def _describe_corpus(spark: SparkSession, project: Project) -> DataFrame:
    stats_df = reports.corpus_stats(
        read_papers(spark, project.corpus), "data_collected"
    )
    return stats_df.select("total_papers", "categories_count")


def _print_rows(df: DataFrame) -> None:
    json_col = to_json(struct("*"), {"ignoreNullFields": "false"})
    for (line,) in df.select(json_col).toLocalIterator():
        print(line)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("topicshelf", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[..., DataFrame], help_text: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=help_text, formatter_class=ArgumentDefaultsHelpFormatter
        )
        subparser.set_defaults(command=handler)
        subparser.add_argument(
            "project", help="the folder that holds the project's results"
        )
        subparser.add_argument(
            "--corpus", help="where the corpus is, if not in the project folder"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        return subparser

    run_parser = add_command(
        "run", _run, "collect a corpus from the feed and cluster it"
    )
    run_parser.add_argument(
        "--only", choices=cluster.STAGES, help="run just this stage"
    )
    run_parser.add_argument("--feed", help="Parquet table of feed entries")
    _add_request_options(run_parser)
    _add_cluster_options(run_parser)

    clean_parser = add_command(
        "clean", _run_clean, "make the corpus from a whole table of papers"
    )
    clean_parser.add_argument("papers", help="Parquet or CSV table of papers")

    refresh_parser = add_command(
        "refresh", _run_refresh, "refit the clusters on a grown corpus, keeping numbers"
    )
    _add_refresh_options(refresh_parser)
    for command_parser, default in (
        (run_parser, "csv"),
        (refresh_parser, "csv"),
        (clean_parser, "parquet"),
    ):
        command_parser.add_argument(
            "--format", choices=("csv", "parquet"), default=default, help="output"
        )

    import_parser = add_command(
        "import", _run_import, "make the corpus from XML, JSON-lines and CSV files"
    )
    import_parser.add_argument("folder", help="the folder that holds the files")

    file_parser = add_command(
        "file", _run_file, "file feed entries under the topics of the saved model"
    )
    file_parser.add_argument("feed", help="Parquet table of feed entries")

    _add_browse_options(
        add_command("browse", _run_browse, "show one page of the clustered papers")
    )
    add_command(
        "index",
        _run_index,
        "store an index with which searches skip the papers that cannot match",
    )
    _add_relate_options(
        add_command("relate", _run_relate, "store every paper's most similar papers")
    )
    related_parser = add_command(
        "related", _list_related_papers, "show the stored further reading for one paper"
    )
    related_parser.add_argument("id", help="the paper's id")
    add_command(
        "map",
        _run_map,
        "store a two-dimensional map of the papers and show its markers",
    )
    add_command("report", _run_report, "show each cluster's size, words and categories")
    add_command("stats", _run_stats, "show the dashboard figures")
    add_command("runs", _list_runs, "show the outcome of every recorded run")
    add_command(
        "droppable",
        _list_droppable_folders,
        "list the folders that newer output has made unnecessary",
    )
    _add_stream_options(
        add_command("stream", _run_stream, "keep a result current as feed files land")
    )
    return parser


def _add_browse_options(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add("--search", help="regular expression to find in title or summary")
    add("--term", help="plain text to find in title, summary or authors")
    add("--cluster", type=int, help="show only this cluster")
    add("--name", help="show only clusters of this name")
    add("--category", help="show only this primary category")
    add("--page", type=int, default=1, help="counted from 1")
    add("--per-page", type=int, default=paging.DEFAULT_PER_PAGE, help="page size")


def _add_relate_options(parser: ArgumentParser) -> None:
    add = parser.add_argument
    default_settings = NeighbourSettings()
    add(
        "--picks",
        type=int,
        default=default_settings.picks,
        help="related papers per paper",
    )
    add(
        "--quality",
        type=float,
        default=default_settings.quality,
        help="least share of the best total",
    )
    add(
        "--block-size",
        type=int,
        default=default_settings.block_size,
        help="papers compared at once",
    )


def _add_refresh_options(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--key",
        nargs="+",
        default=["id"],
        metavar="COLUMN",
        help="what identifies a paper",
    )
    add("--lists", help="folder with the taxonomy.parquet to use")
    add(
        "--max-iterations",
        type=int,
        default=KMeansSettings.max_iterations,
        help="limit of a fit",
    )


def _add_stream_options(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add("job", choices=STREAM_JOBS)
    add("landing", help="the folder in which Parquet files of entries arrive")
    add("--interval", help='such as "5 minutes"; without it, catch up and stop')
    add(
        "--decay",
        type=float,
        default=1.0,
        help="share of weight that centres keep per batch",
    )
    _add_request_options(parser)


def _add_request_options(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add("--lists", help="folder with taxonomy.parquet and stop_words.parquet to use")
    add(
        "--categories", nargs="+", metavar="CODE", help="instead of the default request"
    )
    add(
        "--max-results",
        type=int,
        default=CollectRequest.max_results,
        help="target corpus size",
    )
    add(
        "--primary-mode",
        action="store_true",
        help="accept any allowed primary category",
    )


def _add_cluster_options(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add("--k", type=int, default=KMeansSettings.k, help="number of topics")
    add(
        "--k-range",
        type=int,
        nargs=2,
        metavar=("LOW", "HIGH"),
        help="choose k in this range",
    )
    add("--seed", type=int, default=KMeansSettings.seed, help="seed of the final fit")
    add(
        "--max-iterations",
        type=int,
        default=KMeansSettings.max_iterations,
        help="limit of a fit",
    )
    add(
        "--min-partitions",
        type=int,
        default=KMeansSettings.min_partitions,
        help="tasks of a fit",
    )
    add(
        "--text-columns",
        nargs="+",
        default=FeatureSettings.text_columns,
        help="source of words",
    )
    add(
        "--min-doc-freq",
        type=int,
        default=FeatureSettings.min_doc_freq,
        help="papers per bucket",
    )
    add(
        "--num-features",
        type=int,
        default=FeatureSettings.num_features,
        help="hash buckets",
    )
    add(
        "--unit-length",
        action="store_true",
        help="scale vectors so that length does not matter",
    )
    add(
        "--top-words",
        type=int,
        default=ClusterSettings.top_words,
        help="words per profile",
    )
