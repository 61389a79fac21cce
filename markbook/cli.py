"""Command-line interface that runs one job per invocation against a warehouse directory."""

import argparse
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from markbook.analytics.performances import valid_performances
from markbook.functions.disciplines import BUILT_IN_ALIASES
from markbook.plans import (
    cleaning,
    deliveries,
    fetching,
    importing,
    ingest,
    linking,
    maintenance,
    packaging,
    publishing,
    runs,
    updating,
)
from markbook.plans.archive import archive_superseded
from markbook.plans.backfill import Backfill
from markbook.plans.history import ListingHistory
from markbook.plans.warehouse import Warehouse, save
from markbook.queries.inputs import Inputs
from markbook.scaling.partitioning import repartition_small_scan
from markbook.scope import ALL_TIME, BOTH, MODES, SEASONS, Scope
from markbook.session import build_session
from markbook.sources.configuration import OPTIONS_FILE, merge_aliases
from markbook.sources.folder import Folder
from markbook.sources.raw_lists import read_upload
from markbook.sources.tables import stream_table
from markbook.streaming.pages import AttemptStatus, FetchHealth, ListIngest
from markbook.streaming.performances import (
    AllTimePublisher,
    SeasonLeaders,
    SeasonPublisher,
)
from markbook.streaming.uploads import UploadIngest

STREAMS = {
    job.name: job
    for job in (
        ListIngest,
        AttemptStatus,
        FetchHealth,
        SeasonPublisher,
        AllTimePublisher,
        SeasonLeaders,
        UploadIngest,
    )
}


@dataclass(frozen=True)
class _JobContext:
    """Resolved arguments for a single job invocation."""

    warehouse: Warehouse
    inputs: Inputs
    scope: Scope
    arguments: argparse.Namespace

    def pages(self, archived_too: bool = False) -> DataFrame:
        """The ``result_pages`` table, or with ``--from-store`` the warehouse's own pages."""
        if not self.arguments.from_store:
            return self.inputs.pages()
        warehouse = self.warehouse
        return repartition_small_scan(
            deliveries.all_pages(warehouse) if archived_too else warehouse.pages.read()
        )

    def folder(self, path: str) -> Folder:
        return Folder(self.warehouse.spark, path)

    def countries(self) -> DataFrame:
        return self.inputs.countries(self.arguments.options_file)

    def catalog(self) -> DataFrame:
        return self.inputs.catalog(self.arguments.options_file)

    def aliases(self) -> Mapping[str, str]:
        if self.arguments.extra_aliases:
            return merge_aliases(self.inputs.table("extra_aliases"))
        return BUILT_IN_ALIASES


def _load(call: _JobContext) -> DataFrame:
    """merge the raw_performances table into the raw store, list by list"""
    return ingest.upsert_lists(call.warehouse, call.scope.restrict(call.inputs.raw()))


def _add_pages(call: _JobContext) -> None:
    """add the new pages of the result_pages table to the page store"""
    deliveries.add_pages(
        call.warehouse, call.scope.restrict(call.inputs.table("result_pages"))
    )


def _deliver(call: _JobContext) -> DataFrame:
    """add-pages, then extract, clean, publish and archive what they touch"""
    pages_df = call.scope.restrict(call.inputs.table("result_pages"))
    log_df = deliveries.ingest_delivery(
        call.warehouse, pages_df, call.countries(), call.aliases()
    )
    return log_df.orderBy(log_df.delivery.desc(), "mode", "list_year")


def _extract(call: _JobContext) -> None:
    """turn stored pages into lists in the raw store"""
    ingest.extract_lists(call.warehouse, call.pages(), call.scope)


def _clean(call: _JobContext) -> None:
    """rebuild the cleaned store from the raw store"""
    raw_df = call.warehouse.raw.read(call.scope)
    cleaning.clean_lists(
        call.warehouse, raw_df, call.countries(), call.scope, call.aliases()
    )


def _publish(call: _JobContext) -> None:
    """write the yearly and all-time datasets from the cleaned store"""
    runs.publish_stored(call.warehouse, call.scope)


def _run(call: _JobContext) -> None:
    """extract, clean and publish"""
    runs.run_end_to_end(
        call.warehouse, call.pages(), call.countries(), call.scope, call.aliases()
    )


def _refresh(call: _JobContext) -> None:
    """update one season, by default the current one, and republish all years"""
    pages_df = call.pages()
    as_of = call.arguments.as_of
    year = call.scope.year
    runs.refresh_season(
        call.warehouse, pages_df, call.countries(), as_of, year, call.aliases()
    )


def _combine(call: _JobContext) -> None:
    """rebuild the yearly datasets and merge them into one"""
    publishing.combine_seasons(
        call.warehouse, call.warehouse.cleaned.read(Scope(SEASONS))
    )


def _split(call: _JobContext) -> None:
    """split the combined and all-time datasets by sex, type and discipline"""
    splitters = {SEASONS: publishing.split_seasons, ALL_TIME: publishing.split_all_time}
    for mode, split in splitters.items():
        if call.scope.mode in (mode, BOTH):
            manifest_df = split(
                call.warehouse, call.warehouse.cleaned.read(Scope(mode))
            )
            save(manifest_df, call.warehouse.reports / f"splits/{mode}")


def _update(call: _JobContext) -> DataFrame:
    """rewrite those combined and split outputs that the yearly datasets have changed"""
    return updating.update_release(call.warehouse).where("action != 'unchanged'")


def _package(call: _JobContext) -> DataFrame:
    """write each dataset as one verified CSV file to --delivery-dir"""
    return packaging.package_release(
        call.warehouse, call.folder(call.arguments.delivery_dir)
    )


def _inventory(call: _JobContext) -> DataFrame:
    """report the size and row count of every dataset"""
    return publishing.take_inventory(call.warehouse.datasets, call.warehouse.live)


def _export(call: _JobContext) -> DataFrame:
    """write each raw list and each cleaned discipline group as CSV"""
    cleaning.export_groups(call.warehouse, call.warehouse.cleaned.read(call.scope))
    return ingest.export_lists(call.warehouse, call.warehouse.raw.read(call.scope))


def _clean_uploads(call: _JobContext) -> None:
    """rebuild the cleaned store from the CSV lists in --upload-dir or raw_files"""
    upload_dir = call.arguments.upload_dir
    warehouse = call.warehouse
    files_df = (
        read_upload(Folder(warehouse.spark, upload_dir))
        if upload_dir
        else call.inputs.files()
    )
    cleaned_df = cleaning.clean_uploads(
        warehouse, files_df, call.countries(), call.scope, call.aliases()
    )
    cleaning.import_cleaned(warehouse, cleaned_df, call.scope)


def _load_cleaned(call: _JobContext) -> None:
    """rebuild the cleaned store from the cleaned CSV files in --cleaned-dir"""
    warehouse = call.warehouse
    cleaned_dir = Folder(warehouse.spark, call.arguments.cleaned_dir)
    if not cleaned_dir.exists():
        raise FileNotFoundError(cleaned_dir.path)
    cleaning.import_cleaned(
        warehouse, cleaning.load_cleaned_tree(warehouse, cleaned_dir), call.scope
    )


def _import(call: _JobContext) -> DataFrame:
    """replace the years found in --cleaned-dir in the cleaned store; report misfit cells"""
    cleaned_dir = call.folder(call.arguments.cleaned_dir)
    summary_df = importing.import_cleaned_files(call.warehouse, cleaned_dir, call.scope)
    return summary_df.where("rejected_cells > 0")


def _clean_export(call: _JobContext) -> None:
    """clean the exported raw lists, or those in --upload-dir, into CSV groups"""
    upload_dir = call.arguments.upload_dir
    warehouse = call.warehouse
    source_dir = (
        Folder(warehouse.spark, upload_dir)
        if upload_dir
        else warehouse.exports / "raw_lists"
    )
    cleaning.clean_export(
        warehouse, source_dir, call.countries(), call.scope, call.aliases()
    )


def _publish_from_csv(call: _JobContext) -> None:
    """publish the datasets straight from the cleaned CSV files in --cleaned-dir"""
    cleaned_dir = Folder(call.warehouse.spark, call.arguments.cleaned_dir)
    publishing.publish_tree(call.warehouse, cleaned_dir, call.scope)


def _adopt_yearly_datasets(call: _JobContext) -> DataFrame:
    """combine and split the yearly datasets as they are, plain files too"""
    return publishing.adopt_datasets(call.warehouse)


def _archive(call: _JobContext) -> DataFrame:
    """move superseded fetches from the warehouse's page store to its archive"""
    return archive_superseded(call.warehouse).groupBy("status").count()


def _compact(call: _JobContext) -> None:
    """fold what was appended to the raw store and to the stream's page log"""
    call.warehouse.raw.compact()
    ListIngest(call.warehouse).log.compact()


def _link_dimensions(call: _JobContext) -> None:
    """store the results with ids that lead to tables of persons, venues and events"""
    cleaned_df = call.warehouse.cleaned.read()
    output_dir = call.warehouse.tables / "linked"
    linking.publish_linked_results(cleaned_df, call.countries(), output_dir)


def _run_stream(call: _JobContext) -> None:
    """run the streaming job --stream on the Parquet files that arrive in --landing-dir"""
    job_cls = STREAMS[call.arguments.stream]
    is_publisher = job_cls in (SeasonPublisher, AllTimePublisher)
    job = (
        job_cls(call.warehouse, call.countries(), call.aliases())
        if is_publisher
        else job_cls(call.warehouse)
    )
    stream_df = stream_table(
        call.warehouse.spark, call.arguments.landing_dir, job.table
    )
    job.start(stream_df, call.arguments.every).awaitTermination()


def _queue(call: _JobContext) -> DataFrame:
    """register finished seasons and list what must be fetched next"""
    pages_df = call.pages(archived_too=True)
    catalog_df = call.catalog()
    as_of = call.arguments.as_of
    fetching.register_completed_seasons(call.warehouse, pages_df, catalog_df, as_of)
    return fetching.queue_due_lists(
        call.warehouse, call.inputs.requests(), pages_df, catalog_df, as_of
    )


def _backfill(call: _JobContext) -> DataFrame:
    """load the requested past seasons, committing year by year"""
    backfill = Backfill(call.warehouse, call.arguments.as_of)
    backfill.enqueue(call.inputs.requests(), call.catalog())
    backfill.work_year_by_year(call.pages(archived_too=True))
    return (
        backfill.status()
        .groupBy("list_year", "status")
        .count()
        .orderBy("list_year", "status")
    )


def _register_finished_years(call: _JobContext) -> None:
    """register the years that the configuration declares finished"""
    call.warehouse.finished_seasons.add(call.inputs.finished_seasons())


def _reset(call: _JobContext) -> DataFrame:
    """reopen the season of --year and rebuild its raw lists from the pages"""
    return maintenance.reset_season(call.warehouse, call.pages(), call.scope.year)


def _regroup(call: _JobContext) -> DataFrame:
    """move cleaned rows to the groups that the aliases give them"""
    return maintenance.regroup(call.warehouse, call.aliases())


def _relabel(call: _JobContext) -> DataFrame:
    """resolve the country names of the cleaned store again"""
    return maintenance.relabel_countries(call.warehouse, call.countries())


def _merge_history(call: _JobContext) -> None:
    """merge new fetches into the history of each list"""
    ListingHistory(call.warehouse).merge(
        call.scope.restrict(call.pages(archived_too=True))
    )


def _write_results(call: _JobContext) -> None:
    """store one row per real individual result, for rankings and studies"""
    valid_df = valid_performances(call.warehouse.cleaned.read())
    save(valid_df, call.warehouse.tables / "valid_performances")


JOBS: dict[str, Callable[[_JobContext], DataFrame | None]] = {
    "run": _run,
    "deliver": _deliver,
    "add-pages": _add_pages,
    "extract": _extract,
    "clean": _clean,
    "publish": _publish,
    "combine": _combine,
    "split": _split,
    "update": _update,
    "package": _package,
    "inventory": _inventory,
    "refresh": _refresh,
    "load": _load,
    "export": _export,
    "clean-uploads": _clean_uploads,
    "load-cleaned": _load_cleaned,
    "import": _import,
    "clean-export": _clean_export,
    "publish-tree": _publish_from_csv,
    "adopt": _adopt_yearly_datasets,
    "queue": _queue,
    "finish": _register_finished_years,
    "backfill": _backfill,
    "reset": _reset,
    "regroup": _regroup,
    "relabel": _relabel,
    "history": _merge_history,
    "results": _write_results,
    "link": _link_dimensions,
    "archive": _archive,
    "compact": _compact,
    "follow": _run_stream,
}


def _parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="markbook",
        description="Run one job on a warehouse of track-and-field top lists.",
        epilog="jobs:\n"
        + "\n".join(f"  {name:15}{job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    add_arg = parser.add_argument
    add_arg("job", choices=JOBS, metavar="job", help="one of the jobs below")
    add_arg(
        "--warehouse", required=True, help="the folder that the jobs read and write"
    )
    add_arg("--data-dir", default=".", help="the folder of the input tables")
    add_arg("--mode", choices=MODES, default=BOTH, help="the lists to work on")
    add_arg("--year", type=int, help="limit season lists to one year")
    add_arg(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="today, as YYYY-MM-DD",
    )
    add_arg(
        "--config-dir",
        help="a folder of JSON files to use instead of the config_files table",
    )
    add_arg(
        "--options-file",
        default=OPTIONS_FILE,
        help="the document with disciplines and countries",
    )
    add_arg(
        "--extra-aliases",
        action="store_true",
        help="also apply the extra_aliases table",
    )
    add_arg(
        "--from-store",
        action="store_true",
        help="read pages from the warehouse's page store",
    )
    add_arg("--upload-dir", help="a folder of raw CSV lists")
    add_arg(
        "--cleaned-dir",
        help="a folder with cleaned CSV files in seasons/<year> and all-time",
    )
    add_arg(
        "--dataset-dir",
        help="a folder of datasets to use instead of the warehouse's own",
    )
    add_arg("--delivery-dir", help="the folder that receives one CSV file per dataset")
    add_arg("--stream", choices=STREAMS, help="the streaming job to run")
    add_arg("--landing-dir", help="the folder in which new Parquet files arrive")
    add_arg("--every", help="keep following at this interval, such as '5 minutes'")
    args = parser.parse_args(argv)
    if args.job == "follow" and not (args.stream and args.landing_dir):
        parser.error("follow needs --stream and --landing-dir")
    if args.job in ("load-cleaned", "import", "publish-tree") and not args.cleaned_dir:
        parser.error(f"{args.job} needs --cleaned-dir")
    if args.job == "package" and not args.delivery_dir:
        parser.error("package needs --delivery-dir")
    if args.job == "reset" and args.year is None:
        parser.error("reset needs --year")
    return args


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line and show the first rows of its report, if any."""
    args = _parse_args(argv)
    logging.basicConfig(level=logging.WARNING)
    spark = SparkSession.getActiveSession() or build_session()
    warehouse = Warehouse(spark, args.warehouse, args.dataset_dir)
    inputs = Inputs(spark, args.data_dir, args.config_dir)
    call = _JobContext(warehouse, inputs, Scope(args.mode, args.year), args)
    report_df = JOBS[args.job](call)
    if report_df is not None:
        report_df.show(50, truncate=False)
