"""Commands that load and maintain the job application warehouse."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date

from batchwright import catalog
from batchwright.loads import backlog
from batchwright.loads.batches import BatchRejected, FactLoadResult, LookupLoadResult
from batchwright.loads.by_name import load_catalog_tables
from batchwright.loads.erasure import erase
from batchwright.loads.job import LoadJob
from batchwright.loads.lookup_load import load_lookups
from batchwright.loads.release import get_rows_awaiting_correction, release_rows
from batchwright.lookups import employees, repair
from batchwright.merging.change_feed import expire_images
from batchwright.merging.replica import Replica
from batchwright.merging.upsert import repartition_fact
from batchwright.operators.source_systems import build_registry
from batchwright.plans.applications import APPLICATIONS
from batchwright.plans.feed import Feed
from batchwright.plans.run import Run
from batchwright.plans.tables import REGISTRY_PARTS, SOURCE_REGISTRY
from batchwright.reports.export import export_applications
from batchwright.reports.requisitions import load_with_summary
from batchwright.session import build_session
from batchwright.sources.delimited import land_files
from batchwright.sources.warehouse import Warehouse, is_warehouse, open_tables
from batchwright.staging import date_layouts
from batchwright.streaming.loading import LoadStream
from batchwright.streaming.runner import read_file_stream

Options = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> str | None:
    """Run a command and return a ``sys.exit`` value: None, or the batch rejection message."""
    options = _build_parser().parse_args(argv)
    try:
        options.command(options)
    except BatchRejected as error:
        return f"batch rejected: {error}"
    return None


def _init(options: Options) -> None:
    """Create a warehouse from a folder of tables, building the source registry if missing."""
    spark = build_session()
    warehouse = Warehouse.create(
        spark, options.warehouse, open_tables(spark, options.tables)
    )
    if not warehouse.folders_of(SOURCE_REGISTRY):
        warehouse.replace(
            SOURCE_REGISTRY, build_registry(*map(warehouse.read, REGISTRY_PARTS))
        )


def _land(options: Options) -> None:
    """Land delimited extract files in staging, overwriting existing data for the same dates."""
    csv_options = {"lineSep": "\r\n"} if options.crlf else {}
    for day in land_files(
        _open(options), APPLICATIONS, options.inbox, options.date, **csv_options
    ):
        print(day)


def _load(options: Options) -> None:
    """Load the oldest pending batch in strict mode."""
    result = backlog.load_next_batch(_job(options))
    _report_results([result] if result else [])


def _load_pending(options: Options) -> None:
    """Load all pending batches in strict mode (stop at the first failure) or quarantine mode."""
    load = backlog.load_backlog if options.quarantine else backlog.catch_up
    _report_results(load(_job(options)))


def _load_catalog_tables(options: Options) -> None:
    """Load pending batches from one catalog database into another in strict mode."""
    databases = options.staging_database, options.warehouse_database
    _report_results(
        list(load_catalog_tables(build_session(), APPLICATIONS, *databases, Run.now()))
    )


def _detect_date_formats(options: Options) -> None:
    """Detect date formats, save them for all later commands, and print the day-first ones."""
    warehouse = _open(options)
    extract = warehouse.read(APPLICATIONS.extract)
    date_formats = date_layouts.write_layouts(warehouse, extract, APPLICATIONS)
    for row in sorted(
        date_formats.filter(f"layout = '{date_layouts.DAY_FIRST}'").collect()
    ):
        print(json.dumps(row.asDict(), default=str))


def _replicate(options: Options) -> None:
    """Sync the applications replica in another warehouse, creating it if needed."""
    source = _open(options)
    open_target = (
        Warehouse if is_warehouse(source.spark, options.replica) else Warehouse.create
    )
    replica = Replica(source, open_target(source.spark, options.replica), APPLICATIONS)
    if replica.position is None or options.start_over:
        replica.copy_fact()
    print(replica.catch_up(), "commits applied, up to", replica.position)


def _expire_change_images(options: Options) -> None:
    """Expire change feed images up to a commit that every replica has applied."""
    expire_images(_open(options), APPLICATIONS, options.commit)


def _partition_applications(options: Options) -> None:
    """Repartition the applications table by source system and creation month."""
    repartition_fact(_open(options), APPLICATIONS)


def _erase(options: Options) -> None:
    """Erase the candidates in a Parquet table of ids, and print the folders left to delete."""
    warehouse = _open(options)
    requests = warehouse.spark.read.parquet(options.requests)
    erase(warehouse, APPLICATIONS, APPLICATIONS.field_from("candidate_id"), requests)
    _list_unused_folders(options)


def _link_names(options: Options) -> None:
    """Link names in a Parquet table to employee ids, building the employee directory if missing."""
    warehouse = _open(options)
    if options.learn or not warehouse.folders_of(employees.DIRECTORY):
        pairs = employees.extract_employee_names(
            warehouse.read(APPLICATIONS.extract), APPLICATIONS
        )
        employees.write_directory(warehouse, pairs)
    names = warehouse.spark.read.parquet(options.names)
    links = employees.link_names(
        names, options.column, warehouse.read(employees.DIRECTORY)
    )
    links.write.parquet(options.output)


def _summarize(options: Options) -> None:
    """Load all pending batches in quarantine mode, keeping the requisition summary in sync."""
    warehouse = _open(options)
    _report_results(load_with_summary(warehouse, Run.now(), _get_feed(warehouse)))


def _release_quarantined(options: Options) -> None:
    """Apply a Parquet table of corrections (row_id, column_name, new_text) to quarantined rows."""
    warehouse = _open(options)
    corrections = warehouse.spark.read.parquet(options.corrections)
    release_rows(warehouse, _get_feed(warehouse), corrections, Run.now())
    print(
        get_rows_awaiting_correction(warehouse.read(APPLICATIONS.quarantine)).count(),
        "rows still held",
    )


def _reprocess(options: Options) -> None:
    """Flag a loaded date for reprocessing and reload every flagged batch."""
    _report_results(backlog.reprocess(_job(options), options.date))


def _load_lookups(options: Options) -> None:
    """Insert new names from pending batches into the selected lookup tables (default: all)."""
    categories = options.lookup and [
        APPLICATIONS.category(name) for name in options.lookup
    ]
    _print_results(load_lookups(_job(options), categories, options.max_batches))


def _rebuild(options: Options) -> None:
    """Build a new warehouse using only the staging table and source registry of another."""
    spark = build_session()
    to_copy = [APPLICATIONS.extract, SOURCE_REGISTRY]
    Warehouse.create(
        spark, options.warehouse, open_tables(spark, options.tables), only=to_copy
    )
    _report_results(backlog.load_backlog(_job(options)))


def _stream(options: Options) -> None:
    """Stage and load Parquet extracts in quarantine mode as they arrive in a folder."""
    warehouse = _open(options)
    job = LoadStream(warehouse, _get_feed(warehouse))
    extract_stream = read_file_stream(
        warehouse.spark, APPLICATIONS.extract, options.folder
    )
    job.start(extract_stream, options.every).awaitTermination()


def _repair_ids(options: Options) -> None:
    """Backfill null and dangling lookup ids from previously loaded extracts."""
    print(
        repair.repair_ids(_open(options), APPLICATIONS, Run.now()).count(),
        "ids repaired",
    )


def _deduplicate_lookups(options: Options) -> None:
    """Deduplicate lookup members that differ only in case or leading and trailing spaces."""
    print(
        repair.merge_twins(_open(options), APPLICATIONS, Run.now()).count(),
        "ids repointed",
    )


def _compact_lookups(options: Options) -> None:
    """Compact each lookup table into one folder (every load that appends to it adds a folder)."""
    warehouse = _open(options)
    for category in APPLICATIONS.categories:
        warehouse.replace(
            category.table, warehouse.read(category.table).hint("rebalance")
        )


def _export(options: Options) -> None:
    """Publish the human-readable applications export and print its folder."""
    warehouse = _open(options)
    export_applications(warehouse)
    for partition_path in warehouse.folders["job_app_export"][:1]:
        print(partition_path.rpartition("/")[0])


def _list_unused_folders(options: Options) -> None:
    """Print the folders of old table versions and failed runs, for a retention job to delete."""
    for folder in _open(options).unused_folders():
        print(folder)


def _run_query(options: Options) -> None:
    """Run a built-in query without modifying the source tables."""
    result = catalog.get_all_queries()[options.name](build_session(), options.tables)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=False)


def _list_queries(options: Options) -> None:
    """List the built-in queries and their descriptions in the format of QUERIES.md."""
    print("# Ready-made queries")
    for area in catalog.AREAS:
        print(f"\n## {area}\n")
        for name, query in catalog.get_area_queries(area).items():
            print(f"- `{name}`: {inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="batchwright", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        name: str, handler: Callable[[Options], None], *args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for arg in args:
            subparser.add_argument(arg)
        return subparser

    add("init", _init, "warehouse", "tables")
    land = add("land", _land, "warehouse", "inbox")
    land.add_argument("--date", action="append", type=date.fromisoformat)
    land.add_argument(
        "--crlf", action="store_true", help="records end in CR LF instead of LF"
    )
    add("load", _load, "warehouse")
    add("catch-up", _load_pending, "warehouse").add_argument(
        "--quarantine", action="store_true"
    )
    add("load-named", _load_catalog_tables, "staging_database", "warehouse_database")
    add("detect-layouts", _detect_date_formats, "warehouse")
    replicate = add("replicate", _replicate, "warehouse", "replica")
    replicate.add_argument(
        "--start-over", action="store_true", help="copy the whole table again"
    )
    add("expire-images", _expire_change_images, "warehouse").add_argument(
        "commit", type=int
    )
    add("arrange", _partition_applications, "warehouse")
    add("erase", _erase, "warehouse", "requests")
    link = add("link-names", _link_names, "warehouse", "names", "column", "output")
    link.add_argument(
        "--learn", action="store_true", help="first add what staging now states"
    )
    add("summarize", _summarize, "warehouse")
    add("release", _release_quarantined, "warehouse", "corrections")
    add("reprocess", _reprocess, "warehouse").add_argument(
        "date", type=date.fromisoformat
    )
    lookups = add("load-lookups", _load_lookups, "warehouse")
    lookup_names = [category.lookup for category in APPLICATIONS.categories]
    lookups.add_argument("--lookup", action="append", choices=lookup_names)
    lookups.add_argument("--max-batches", type=int)
    add("rebuild", _rebuild, "warehouse", "tables")
    stream = add("stream", _stream, "warehouse", "folder")
    stream.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    add("repair-ids", _repair_ids, "warehouse")
    add("merge-twins", _deduplicate_lookups, "warehouse")
    add("compact-lookups", _compact_lookups, "warehouse")
    add("export", _export, "warehouse")
    add("unused-folders", _list_unused_folders, "warehouse")
    query = add("query", _run_query, "tables")
    query.add_argument("name", choices=catalog.get_all_queries(), metavar="name")
    query.add_argument(
        "--output", help="a new folder to write the whole result to, as Parquet"
    )
    query.add_argument(
        "--show", type=int, default=20, help="the rows to print without --output"
    )
    add("queries", _list_queries)
    return parser


def _open(options: Options) -> Warehouse:
    return Warehouse(build_session(), options.warehouse)


def _job(options: Options) -> LoadJob:
    warehouse = _open(options)
    return LoadJob(warehouse, _get_feed(warehouse), Run.now())


def _get_feed(warehouse: Warehouse) -> Feed:
    """Return the applications feed, configured with the last detected date formats, if any."""
    date_formats = warehouse.read(date_layouts.get_layouts_table(APPLICATIONS))
    return date_layouts.with_layouts(APPLICATIONS, date_formats)


def _print_results(results: Sequence[FactLoadResult | LookupLoadResult]) -> None:
    for result in results:
        print(json.dumps(asdict(result), default=str))


def _report_results(results: Sequence[FactLoadResult]) -> None:
    """Print each batch's result and raise ``BatchRejected`` if any batch failed."""
    _print_results(results)
    if errors := [
        f"{result.src_file_date}: {result.error}" for result in results if result.error
    ]:
        raise BatchRejected("; ".join(errors))
